-- The excess is computed week by week from the one before.
WITH RECURSIVE weeks AS (SELECT range AS t, DATE '2025-05-05' + CAST(7 * range AS INTEGER) AS monday FROM range(0, 56)),
x AS (
    SELECT s.uf, t, monday, count(i.uf) AS x
    FROM (SELECT DISTINCT uf FROM admission_stays) s CROSS JOIN weeks
    LEFT JOIN stays_dated i ON i.uf = s.uf AND i.entrada BETWEEN monday AND monday + 6
    GROUP BY ALL
),
level AS (SELECT uf, avg(x) AS m, stddev_pop(x) AS s FROM x GROUP BY uf),
steps AS (
    SELECT uf, CAST(-1 AS BIGINT) AS t, CAST(0 AS DOUBLE) AS excess FROM level
    UNION ALL
    SELECT p.uf, p.t + 1, greatest(0, p.excess + x.x - l.m - l.s / 2)
    FROM steps p JOIN x ON x.uf = p.uf AND x.t = p.t + 1 JOIN level l ON l.uf = p.uf
),
runs AS (SELECT *, count(CASE WHEN excess = 0 THEN 1 END) OVER (PARTITION BY uf ORDER BY t) AS run FROM steps),
found AS (
    SELECT r.uf, run, min(r.t) AS first_week, min(CASE WHEN excess > 5 * s THEN r.t END) AS alarm
    FROM runs r JOIN level l ON l.uf = r.uf
    WHERE excess > 0
    GROUP BY ALL
)
SELECT f.uf AS sg_uf_paciente, min(monday) AS inicio, max(monday) AS alerta, CAST(sum(x) AS BIGINT) AS internacoes
FROM found f JOIN x ON x.uf = f.uf AND x.t BETWEEN first_week AND alarm
GROUP BY f.uf, run
