SELECT uf AS sg_uf_paciente, CAST(year(dt) AS INTEGER) AS ano_vacina, CAST(month(dt) AS INTEGER) AS mes,
       count(*) AS internacoes
FROM (
    SELECT uf, CASE WHEN regexp_full_match(DT_INTER, '\d{8}') THEN try_strptime(DT_INTER, '%Y%m%d') END AS dt
    FROM admission_stays
    WHERE starts_with(DIAG_PRINC, 'J10') OR starts_with(DIAG_PRINC, 'J11')
)
WHERE dt IS NOT NULL
GROUP BY ALL
