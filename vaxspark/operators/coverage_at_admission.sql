-- Each stay counts its state's earlier doses anew.
WITH given AS (SELECT sg_uf_paciente AS uf, dt_vacina AS dia, count(*) AS n FROM prepared WHERE dt_vacina IS NOT NULL GROUP BY ALL),
reached AS (
    SELECT N_AIH, i.uf, entrada,
           CAST(coalesce((SELECT sum(n) FROM given g WHERE g.uf = i.uf AND g.dia < i.entrada), 0) AS BIGINT) AS total_doses
    FROM stays_dated i
)
SELECT N_AIH, r.uf AS sg_uf_paciente, entrada AS data_internacao, total_doses,
       CASE WHEN populacao > 0 THEN total_doses / populacao * 100000 END AS cobertura_100k
FROM reached r LEFT JOIN state_dim s ON s.sg_uf_paciente = r.uf
