SELECT sg_uf_paciente, ano_vacina, mes, count(*) AS internacoes FROM admissions_dated GROUP BY ALL
