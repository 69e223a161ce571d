SELECT co_documento, age AS nu_idade_paciente,
       CASE WHEN age < 5 THEN '0-4' WHEN age < 12 THEN '5-11' WHEN age < 18 THEN '12-17'
            WHEN age < 30 THEN '18-29' WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49'
            WHEN age < 60 THEN '50-59' ELSE '60+' END AS faixa_etaria
FROM (
    SELECT co_documento,
           coalesce(
               CASE WHEN regexp_full_match(regexp_replace(nu_idade_paciente, '^\s+|\s+$', '', 'g'),
                                           '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    THEN try_cast(trunc(try_cast(regexp_replace(nu_idade_paciente, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER)
               END,
               0) AS age
    FROM dose_records
)
