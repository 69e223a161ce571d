SELECT mes_ano, regiao, count(*) AS total_doses FROM prepared
WHERE ano_vacina IN (2025, 2026) GROUP BY ALL
ORDER BY mes_ano, regiao NULLS LAST
