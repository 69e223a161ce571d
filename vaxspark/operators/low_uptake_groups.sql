WITH states AS (SELECT sg_uf_paciente, populacao FROM state_dim WHERE populacao > 0),
counts AS (
    SELECT sg_uf_paciente, ds_vacina_grupo_atendimento, count(*) AS n
    FROM prepared JOIN states USING (sg_uf_paciente)
    WHERE ds_vacina_grupo_atendimento IS NOT NULL
    GROUP BY ALL
),
country AS (
    SELECT ds_vacina_grupo_atendimento, sum(n) / (SELECT sum(populacao) FROM states) * 100000 AS nacional_100k
    FROM counts GROUP BY ALL
)
SELECT s.sg_uf_paciente, c.ds_vacina_grupo_atendimento, coalesce(n, 0) AS total_doses,
       coalesce(n, 0) / populacao * 100000 AS doses_100k, nacional_100k,
       coalesce(n, 0) / populacao * 100000 / nacional_100k AS razao
FROM states s CROSS JOIN country c
LEFT JOIN counts k ON k.sg_uf_paciente = s.sg_uf_paciente AND k.ds_vacina_grupo_atendimento = c.ds_vacina_grupo_atendimento
ORDER BY razao, s.sg_uf_paciente, c.ds_vacina_grupo_atendimento
