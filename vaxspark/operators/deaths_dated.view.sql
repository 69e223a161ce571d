-- Influenza death records with their folder year, folder state and month of death.
SELECT CAST(ano AS INTEGER) AS ano_execucao, uf AS sg_uf_paciente,
       CAST(year(dt) AS INTEGER) AS ano_vacina, CAST(month(dt) AS INTEGER) AS mes
FROM (
    SELECT ano, uf,
           CASE WHEN regexp_full_match(DTOBITO, '\d{8}') THEN try_strptime(DTOBITO, '%d%m%Y') END AS dt
    FROM death_records
    WHERE starts_with(CAUSABAS, 'J10') OR starts_with(CAUSABAS, 'J11')
)
WHERE dt IS NOT NULL
