SELECT SP_NAIH, SP_DTINTER, CAST(year(dt) AS INTEGER) AS ano_vacina, CAST(month(dt) AS INTEGER) AS mes
FROM (
    SELECT SP_NAIH, SP_DTINTER,
           CASE WHEN regexp_full_match(SP_DTINTER, '\d{8}') THEN try_strptime(SP_DTINTER, '%Y%m%d') END AS dt
    FROM admission_acts
)
