SELECT d.sg_uf_paciente, d.total_doses, CAST(coalesce(a.total_internacoes, 0) AS BIGINT) AS total_internacoes
FROM (SELECT sg_uf_paciente, count(*) AS total_doses FROM prepared
      WHERE sg_uf_paciente IS NOT NULL GROUP BY ALL) d
LEFT JOIN (SELECT sg_uf_paciente, count(*) AS total_internacoes FROM admissions_dated GROUP BY ALL) a
  ON a.sg_uf_paciente = d.sg_uf_paciente
