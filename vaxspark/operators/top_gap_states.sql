SELECT sg_uf_paciente, cobertura_100k,
       CASE WHEN ok THEN (1 - CAST(total_doses AS DOUBLE) / max_d) * (CAST(total_internacoes AS DOUBLE) / max_i)
            ELSE 0.0 END AS gap_score
FROM (
    SELECT *, max(total_doses) OVER () AS max_d, max(total_internacoes) OVER () AS max_i,
           max(total_doses) OVER () > 0 AND max(total_internacoes) OVER () > 0 AS ok
    FROM (
        SELECT d.sg_uf_paciente, d.total_doses,
               CASE WHEN s.populacao <> 0 THEN CAST(d.total_doses AS DOUBLE) / s.populacao * 100000 END AS cobertura_100k,
               coalesce(a.n, 0) AS total_internacoes
        FROM (SELECT sg_uf_paciente, count(*) AS total_doses FROM prepared
              WHERE sg_uf_paciente IS NOT NULL GROUP BY ALL) d
        LEFT JOIN state_dim s ON s.sg_uf_paciente = d.sg_uf_paciente
        LEFT JOIN (SELECT sg_uf_paciente, count(*) AS n FROM admissions_dated GROUP BY ALL) a
          ON a.sg_uf_paciente = d.sg_uf_paciente
    )
)
ORDER BY gap_score DESC, sg_uf_paciente
LIMIT 10
