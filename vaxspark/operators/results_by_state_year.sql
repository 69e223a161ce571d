SELECT sg_uf_paciente, ano_vacina, CAST(sum(total_doses) AS BIGINT) AS total_doses
FROM results WHERE sg_uf_paciente IS NOT NULL AND ano_vacina IS NOT NULL GROUP BY ALL
