SELECT m.sg_uf_paciente, m.ano_vacina, m.mes, m.total_doses, m.doses_acumuladas, s.populacao,
       CASE WHEN s.populacao <> 0 THEN CAST(m.total_doses AS DOUBLE) / s.populacao * 100000 END AS cobertura_100k,
       CASE WHEN s.populacao <> 0 THEN CAST(m.doses_acumuladas AS DOUBLE) / s.populacao * 100000 END AS cobertura_100k_acumulada
FROM (
    SELECT sg_uf_paciente, ano_vacina, mes, total_doses,
           CAST(sum(total_doses) OVER (PARTITION BY sg_uf_paciente, ano_vacina ORDER BY mes
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS doses_acumuladas
    FROM (SELECT sg_uf_paciente, ano_vacina, mes, count(*) AS total_doses FROM prepared
          WHERE sg_uf_paciente IS NOT NULL AND ano_vacina IS NOT NULL AND mes IS NOT NULL GROUP BY ALL)
) m
LEFT JOIN state_dim s ON s.sg_uf_paciente = m.sg_uf_paciente
ORDER BY m.sg_uf_paciente, m.ano_vacina, m.mes
