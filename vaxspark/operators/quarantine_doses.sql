SELECT * FROM (
    SELECT d.co_documento, d.ano, d.uf, d.dt_vacina, d.nu_idade_paciente, d.sg_uf_paciente,
           NOT coalesce(regexp_full_match(d.dt_vacina, '\d{4}-\d{2}-\d{2}') AND try_cast(d.dt_vacina AS DATE) IS NOT NULL, false) AS data_invalida,
           NOT coalesce(regexp_full_match(regexp_replace(d.nu_idade_paciente, '^\s+|\s+$', '', 'g'),
                                          '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false) AS idade_invalida,
           s.sg_uf_paciente IS NULL AS uf_desconhecida,
           count(*) AS copias
    FROM dose_records d LEFT JOIN state_dim s ON s.sg_uf_paciente = d.sg_uf_paciente
    WHERE contains(upper(d.ds_vacina), 'INFLUENZA') OR contains(upper(d.ds_vacina), 'GRIPE')
    GROUP BY ALL
)
WHERE data_invalida OR idade_invalida OR uf_desconhecida
