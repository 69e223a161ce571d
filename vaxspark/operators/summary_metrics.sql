SELECT count(*) AS total_doses,
       CAST(round_even(count(*) / 395.0, 0) AS DOUBLE) AS media_diaria,
       count(DISTINCT sg_uf_paciente) AS ufs_atendidas,
       count(DISTINCT co_municipio_paciente) AS municipios_atendidos,
       CAST(round_even(avg(nu_idade_paciente), 1) AS DOUBLE) AS media_idade,
       CAST(round_even(CAST(count(*) FILTER (WHERE tp_sexo_paciente = 'F') AS DOUBLE) / nullif(count(*), 0) * 100, 1) AS DOUBLE) AS pct_feminino,
       CAST(round_even(CAST(count(*) FILTER (WHERE tp_sexo_paciente = 'M') AS DOUBLE) / nullif(count(*), 0) * 100, 1) AS DOUBLE) AS pct_masculino
FROM prepared
