SELECT co_documento,
       try_cast(nullif(regexp_extract(dt_vacina, '^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?\s*$', 1), '') AS DATE) AS dt_vacina,
       coalesce(
           CASE WHEN regexp_full_match(regexp_replace(nu_idade_paciente, '^\s+|\s+$', '', 'g'),
                                       '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(trunc(try_cast(regexp_replace(nu_idade_paciente, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER)
           END,
           0) AS nu_idade_paciente
FROM dose_records
