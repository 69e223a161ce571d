SELECT CONTADOR, DTOBITO, CAST(year(dt) AS INTEGER) AS ano_vacina, CAST(month(dt) AS INTEGER) AS mes
FROM (
    SELECT CONTADOR, DTOBITO,
           CASE WHEN regexp_full_match(DTOBITO, '\d{8}') THEN try_strptime(DTOBITO, '%d%m%Y') END AS dt
    FROM death_records
)
