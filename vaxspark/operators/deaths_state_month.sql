SELECT sg_uf_paciente, ano_vacina, mes, count(*) AS obitos FROM deaths_dated GROUP BY ALL
