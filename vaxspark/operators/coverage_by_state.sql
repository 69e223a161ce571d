SELECT d.sg_uf_paciente, d.total_doses, s.populacao,
       CASE WHEN s.populacao <> 0 THEN CAST(d.total_doses AS DOUBLE) / s.populacao * 100000 END AS cobertura_100k,
       CASE WHEN s.populacao <> 0 THEN CAST(d.total_doses AS DOUBLE) / s.populacao * 100 END AS cobertura_pct
FROM (SELECT sg_uf_paciente, count(*) AS total_doses FROM prepared
      WHERE sg_uf_paciente IS NOT NULL GROUP BY ALL) d
LEFT JOIN state_dim s ON s.sg_uf_paciente = d.sg_uf_paciente
ORDER BY cobertura_100k DESC NULLS LAST, d.sg_uf_paciente
