SELECT d.sg_uf_paciente, d.ano_vacina, d.mes, d.total_doses,
       coalesce(a.n, 0) AS internacoes, coalesce(o.n, 0) AS obitos
FROM (SELECT sg_uf_paciente, ano_vacina, mes, count(*) AS total_doses FROM prepared GROUP BY ALL) d
LEFT JOIN (SELECT sg_uf_paciente, ano_vacina, mes, count(*) AS n FROM admissions_dated GROUP BY ALL) a
  ON a.sg_uf_paciente = d.sg_uf_paciente AND a.ano_vacina = d.ano_vacina AND a.mes = d.mes
LEFT JOIN (SELECT sg_uf_paciente, ano_vacina, mes, count(*) AS n FROM deaths_dated GROUP BY ALL) o
  ON o.sg_uf_paciente = d.sg_uf_paciente AND o.ano_vacina = d.ano_vacina AND o.mes = d.mes
