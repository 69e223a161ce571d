-- Every influenza stay is compared with every day.
SELECT s.uf AS sg_uf_paciente, CAST(d.dia AS DATE) AS dia, count(DISTINCT i.N_AIH) AS pacientes
FROM (SELECT DISTINCT uf FROM admission_stays) s
CROSS JOIN (SELECT unnest(generate_series(DATE '2025-05-01', DATE '2026-05-31', INTERVAL 1 DAY)) AS dia) d
LEFT JOIN stays_dated i ON i.uf = s.uf AND i.saida >= i.entrada AND d.dia BETWEEN i.entrada AND i.saida
GROUP BY ALL
