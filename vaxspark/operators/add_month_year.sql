SELECT co_documento, CAST(month(dt) AS INTEGER) AS mes, CAST(year(dt) AS INTEGER) AS ano_vacina
FROM (
    SELECT co_documento,
           try_cast(nullif(regexp_extract(dt_vacina, '^\s*(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?\s*$', 1), '') AS DATE) AS dt
    FROM dose_records
)
