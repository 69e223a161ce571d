SELECT CAST(coalesce(sum(total_doses), 0) AS BIGINT) AS total_doses,
       count(DISTINCT sg_uf_paciente) AS ufs_atendidas,
       CAST(coalesce(sum(internacoes), 0) AS BIGINT) AS total_internacoes,
       CAST(coalesce(sum(obitos), 0) AS BIGINT) AS total_obitos
FROM results
