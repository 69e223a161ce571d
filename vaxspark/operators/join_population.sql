SELECT d.sg_uf_paciente, d.total_doses, s.populacao
FROM (SELECT sg_uf_paciente, count(*) AS total_doses FROM prepared
      WHERE sg_uf_paciente IS NOT NULL GROUP BY ALL) d
LEFT JOIN state_dim s ON s.sg_uf_paciente = d.sg_uf_paciente
