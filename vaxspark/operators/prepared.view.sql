-- Prepared influenza doses of the study period, with their folder keys ano and uf.
SELECT
    p.dt AS dt_vacina,
    p.ds_vacina, p.co_dose_vacina, p.ds_dose_vacina, p.sg_uf_paciente, p.co_municipio_paciente,
    p.tp_sexo_paciente, p.co_raca_cor_paciente,
    p.age AS nu_idade_paciente,
    p.co_vacina_categoria_atendimento, p.ds_vacina_categoria_atendimento,
    p.co_vacina_grupo_atendimento, p.ds_vacina_grupo_atendimento,
    CASE
        WHEN p.age < 5 THEN '0-4'
        WHEN p.age < 12 THEN '5-11'
        WHEN p.age < 18 THEN '12-17'
        WHEN p.age < 30 THEN '18-29'
        WHEN p.age < 40 THEN '30-39'
        WHEN p.age < 50 THEN '40-49'
        WHEN p.age < 60 THEN '50-59'
        ELSE '60+'
    END AS faixa_etaria,
    s.regiao,
    CAST(month(p.dt) AS INTEGER) AS mes,
    CAST(year(p.dt) AS INTEGER) AS ano_vacina,
    strftime(p.dt, '%Y-%m') AS mes_ano,
    p.ano,
    p.uf
FROM (
    SELECT
        d.*,
        try_cast(nullif(regexp_extract(d.dt_vacina, '^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?\s*$', 1), '') AS DATE) AS dt,
        coalesce(
            CASE WHEN regexp_full_match(regexp_replace(d.nu_idade_paciente, '^\s+|\s+$', '', 'g'),
                                        '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 THEN try_cast(trunc(try_cast(regexp_replace(d.nu_idade_paciente, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER)
            END,
            0) AS age
    FROM dose_records d
    WHERE d.dt_vacina >= '2025-05-01' AND d.dt_vacina <= '2026-05-31'
      AND (contains(upper(d.ds_vacina), 'INFLUENZA') OR contains(upper(d.ds_vacina), 'GRIPE'))
) p
LEFT JOIN state_dim s ON s.sg_uf_paciente = p.sg_uf_paciente
