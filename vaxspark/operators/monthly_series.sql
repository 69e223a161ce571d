SELECT ano_vacina, mes, count(*) AS total_doses FROM prepared
WHERE ano_vacina IS NOT NULL AND mes IS NOT NULL GROUP BY ALL
ORDER BY ano_vacina, mes
