SELECT co_documento, strftime(dt, '%Y-%m') AS mes_ano
FROM (
    SELECT co_documento,
           try_cast(nullif(regexp_extract(dt_vacina, '^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?\s*$', 1), '') AS DATE) AS dt
    FROM dose_records
)
