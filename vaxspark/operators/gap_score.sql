SELECT sg_uf_paciente, total_doses, total_internacoes, doses_norm, internacoes_norm,
       CASE WHEN ok THEN (1 - doses_norm) * internacoes_norm ELSE 0.0 END AS gap_score
FROM (
    SELECT *,
           CASE WHEN ok THEN CAST(total_doses AS DOUBLE) / max_d END AS doses_norm,
           CASE WHEN ok THEN CAST(total_internacoes AS DOUBLE) / max_i END AS internacoes_norm
    FROM (
        SELECT *, max(total_doses) OVER () AS max_d, max(total_internacoes) OVER () AS max_i,
               max(total_doses) OVER () > 0 AND max(total_internacoes) OVER () > 0 AS ok
        FROM (SELECT sg_uf_paciente, CAST(sum(total_doses) AS BIGINT) AS total_doses,
                     CAST(sum(internacoes) AS BIGINT) AS total_internacoes
              FROM results WHERE sg_uf_paciente IS NOT NULL GROUP BY ALL)
    )
)
ORDER BY gap_score DESC, sg_uf_paciente
