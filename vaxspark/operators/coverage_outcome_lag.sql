WITH months AS (SELECT unnest(range(2025 * 12 + 4, 2026 * 12 + 5)) AS m),
states AS (SELECT sg_uf_paciente AS uf, populacao FROM state_dim WHERE populacao > 0),
given AS (SELECT sg_uf_paciente AS uf, ano_vacina * 12 + mes - 1 AS m, count(*) AS n FROM prepared GROUP BY ALL),
outcomes AS (
    SELECT 'internacoes' AS desfecho, sg_uf_paciente AS uf, ano_vacina * 12 + mes - 1 AS m, count(*) AS n FROM admissions_dated GROUP BY ALL
    UNION ALL
    SELECT 'obitos', sg_uf_paciente, ano_vacina * 12 + mes - 1, count(*) FROM deaths_dated GROUP BY ALL
),
reached AS (
    SELECT s.uf, months.m, coalesce((SELECT sum(n) FROM given g WHERE g.uf = s.uf AND g.m <= months.m), 0) / s.populacao AS coverage
    FROM states s CROSS JOIN months
),
pairs AS (
    SELECT k.desfecho, months.m, lag.l, reached.coverage, coalesce(o.n, 0) / s.populacao AS rate
    FROM (VALUES ('internacoes'), ('obitos')) k(desfecho) CROSS JOIN months CROSS JOIN range(0, 7) lag(l) CROSS JOIN states s
    JOIN reached ON reached.uf = s.uf AND reached.m = months.m - lag.l
    LEFT JOIN outcomes o ON o.desfecho = k.desfecho AND o.uf = s.uf AND o.m = months.m
)
SELECT desfecho, format('{:04d}-{:02d}', m // 12, m % 12 + 1) AS mes_ano, CAST(l AS INTEGER) AS defasagem, count(*) AS n,
       CASE WHEN count(*) >= 3 AND min(coverage) < max(coverage) AND min(rate) < max(rate) THEN corr(coverage, rate) END AS r
FROM pairs GROUP BY ALL
