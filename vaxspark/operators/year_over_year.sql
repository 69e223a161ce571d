SELECT doses_2025, ufs_2025, internacoes_2025, obitos_2025,
       doses_2026, ufs_2026, internacoes_2026, obitos_2026,
       doses_2026 - doses_2025 AS delta_doses,
       internacoes_2026 - internacoes_2025 AS delta_internacoes,
       obitos_2026 - obitos_2025 AS delta_obitos
FROM (
    SELECT CAST(coalesce(sum(total_doses) FILTER (WHERE ano_vacina = 2025), 0) AS BIGINT) AS doses_2025,
           count(DISTINCT sg_uf_paciente) FILTER (WHERE ano_vacina = 2025) AS ufs_2025,
           CAST(coalesce(sum(internacoes) FILTER (WHERE ano_vacina = 2025), 0) AS BIGINT) AS internacoes_2025,
           CAST(coalesce(sum(obitos) FILTER (WHERE ano_vacina = 2025), 0) AS BIGINT) AS obitos_2025,
           CAST(coalesce(sum(total_doses) FILTER (WHERE ano_vacina = 2026), 0) AS BIGINT) AS doses_2026,
           count(DISTINCT sg_uf_paciente) FILTER (WHERE ano_vacina = 2026) AS ufs_2026,
           CAST(coalesce(sum(internacoes) FILTER (WHERE ano_vacina = 2026), 0) AS BIGINT) AS internacoes_2026,
           CAST(coalesce(sum(obitos) FILTER (WHERE ano_vacina = 2026), 0) AS BIGINT) AS obitos_2026
    FROM results
)
