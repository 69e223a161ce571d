-- Prepared doses lose their entry time, so the same filters are applied to the raw rows here.
WITH doses AS (
    SELECT coalesce(sg_uf_paciente, '(null)') AS uf, year(dt) * 12 + month(dt) - 1 AS m,
           year(dt_entrada_rnds) * 12 + month(dt_entrada_rnds) - 1 AS entered
    FROM (
        SELECT *, try_cast(nullif(regexp_extract(dt_vacina, '^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?\s*$', 1), '') AS DATE) AS dt
        FROM dose_records
        WHERE dt_vacina >= '2025-05-01' AND dt_vacina <= '2026-05-31'
          AND (contains(upper(ds_vacina), 'INFLUENZA') OR contains(upper(ds_vacina), 'GRIPE'))
    )
    WHERE dt IS NOT NULL
),
months AS (SELECT uf, m, count(*) AS n FROM doses GROUP BY ALL),
newest AS (SELECT max(entered) AS l FROM doses),
known AS (
    SELECT uf, m, d, (SELECT count(*) FROM doses x WHERE x.uf = months.uf AND x.m = months.m AND greatest(x.entered - x.m, 0) <= d) AS n
    FROM months CROSS JOIN range(0, 40) delays(d)
),
factors AS (
    SELECT a.uf, a.d, CASE WHEN sum(b.n) > 0 THEN sum(a.n) / sum(b.n) ELSE 1 END AS f
    FROM known a JOIN known b ON b.uf = a.uf AND b.m = a.m AND b.d = a.d - 1 CROSS JOIN newest
    WHERE a.m + a.d <= l GROUP BY ALL
)
SELECT nullif(uf, '(null)') AS sg_uf_paciente, format('{:04d}-{:02d}', m // 12, m % 12 + 1) AS mes_ano, n AS doses_registradas,
       n * coalesce((SELECT product(f) FROM factors x WHERE x.uf = months.uf AND months.m + x.d > l), 1) AS doses_estimadas
FROM months CROSS JOIN newest
