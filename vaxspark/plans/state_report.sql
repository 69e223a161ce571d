SELECT ano_execucao, sg_uf_paciente, total_doses, total_internacoes, doses_norm, internacoes_norm,
       CASE WHEN ok THEN (1 - doses_norm) * internacoes_norm ELSE 0.0 END AS gap_score
FROM (
    SELECT *,
           CASE WHEN ok THEN CAST(total_doses AS DOUBLE) / max_d END AS doses_norm,
           CASE WHEN ok THEN CAST(total_internacoes AS DOUBLE) / max_i END AS internacoes_norm
    FROM (
        SELECT *,
               max(total_doses) OVER (PARTITION BY ano_execucao) AS max_d,
               max(total_internacoes) OVER (PARTITION BY ano_execucao) AS max_i,
               max(total_doses) OVER (PARTITION BY ano_execucao) > 0
                   AND max(total_internacoes) OVER (PARTITION BY ano_execucao) > 0 AS ok
        FROM (
            SELECT d.ano_execucao, d.sg_uf_paciente, d.total_doses,
                   CAST(coalesce(a.n, 0) AS BIGINT) AS total_internacoes
            FROM (SELECT CAST(ano AS INTEGER) AS ano_execucao, sg_uf_paciente, count(*) AS total_doses
                  FROM prepared WHERE ano IN ('2025', '2026') AND sg_uf_paciente IS NOT NULL GROUP BY ALL) d
            LEFT JOIN (SELECT ano_execucao, sg_uf_paciente, count(*) AS n FROM admissions_dated
                       WHERE ano_execucao IN (2025, 2026) GROUP BY ALL) a
              ON a.ano_execucao = d.ano_execucao AND a.sg_uf_paciente = d.sg_uf_paciente
        )
    )
)
ORDER BY gap_score DESC, sg_uf_paciente, ano_execucao
