SELECT sg_uf_paciente, CAST(sum(total_doses) AS BIGINT) AS total_doses,
       CAST(sum(internacoes) AS BIGINT) AS internacoes, CAST(sum(obitos) AS BIGINT) AS obitos
FROM results WHERE sg_uf_paciente IS NOT NULL GROUP BY ALL
