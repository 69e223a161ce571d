SELECT regiao, ano_vacina, mes, count(*) AS total_doses
FROM prepared GROUP BY ALL
ORDER BY regiao NULLS FIRST, ano_vacina NULLS FIRST, mes NULLS FIRST
