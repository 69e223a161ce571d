SELECT r.sg_uf_paciente, r.total_doses, r.internacoes, r.obitos, s.populacao,
       CASE WHEN s.populacao <> 0 THEN CAST(r.total_doses AS DOUBLE) / s.populacao * 100000 END AS cobertura_100k,
       CASE WHEN s.populacao <> 0 THEN CAST(r.internacoes AS DOUBLE) / s.populacao * 100000 END AS internacoes_100k,
       CASE WHEN s.populacao <> 0 THEN CAST(r.obitos AS DOUBLE) / s.populacao * 100000 END AS obitos_100k
FROM (
    SELECT sg_uf_paciente, CAST(sum(total_doses) AS BIGINT) AS total_doses,
           CAST(sum(internacoes) AS BIGINT) AS internacoes, CAST(sum(obitos) AS BIGINT) AS obitos
    FROM results WHERE sg_uf_paciente IS NOT NULL GROUP BY ALL
) r
LEFT JOIN state_dim s ON s.sg_uf_paciente = r.sg_uf_paciente
ORDER BY internacoes_100k DESC NULLS LAST, r.sg_uf_paciente
