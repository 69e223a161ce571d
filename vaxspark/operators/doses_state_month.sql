SELECT sg_uf_paciente, ano_vacina, mes, count(*) AS total_doses
FROM prepared GROUP BY ALL
ORDER BY sg_uf_paciente NULLS FIRST, ano_vacina NULLS FIRST, mes NULLS FIRST
