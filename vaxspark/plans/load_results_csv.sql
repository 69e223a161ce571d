SELECT sg_uf_paciente, ano_vacina, mes, total_doses, internacoes, obitos, mes_ano FROM results
