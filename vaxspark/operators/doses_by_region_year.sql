SELECT ano_vacina, regiao, count(*) AS total_doses
FROM prepared WHERE ano_vacina IN (2025, 2026) GROUP BY ALL
ORDER BY ano_vacina, total_doses DESC, regiao NULLS LAST
