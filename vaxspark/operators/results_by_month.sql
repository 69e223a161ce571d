SELECT mes_ano, ano_vacina, CAST(sum(total_doses) AS BIGINT) AS total_doses,
       CAST(sum(internacoes) AS BIGINT) AS internacoes
FROM results WHERE mes_ano IS NOT NULL AND ano_vacina IS NOT NULL GROUP BY ALL
ORDER BY mes_ano, ano_vacina
