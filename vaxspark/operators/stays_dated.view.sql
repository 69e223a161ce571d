-- Influenza stays that began on a real day; saida is NULL where the last day isn't one.
SELECT *
FROM (
    SELECT N_AIH, uf,
           CAST(CASE WHEN regexp_full_match(DT_INTER, '\d{8}') THEN try_strptime(DT_INTER, '%Y%m%d') END AS DATE) AS entrada,
           CAST(CASE WHEN regexp_full_match(DT_SAIDA, '\d{8}') THEN try_strptime(DT_SAIDA, '%Y%m%d') END AS DATE) AS saida
    FROM admission_stays
    WHERE starts_with(DIAG_PRINC, 'J10') OR starts_with(DIAG_PRINC, 'J11')
)
WHERE entrada IS NOT NULL
