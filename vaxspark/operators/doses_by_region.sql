SELECT regiao, CAST(count(*) AS BIGINT) AS total_doses
FROM prepared WHERE regiao IS NOT NULL GROUP BY ALL
ORDER BY total_doses DESC, regiao
