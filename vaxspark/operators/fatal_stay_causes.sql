-- Every fatal stay is compared with every certificate.
WITH certificates AS (
    SELECT CAST(CASE WHEN regexp_full_match(DTOBITO, '\d{8}') THEN try_strptime(DTOBITO, '%d%m%Y') END AS DATE) AS dia, CODMUNRES, SEXO, CAUSABAS,
           CASE WHEN regexp_full_match(IDADE, '4\d\d') THEN CAST(IDADE AS INTEGER) - 400
                WHEN regexp_full_match(IDADE, '5\d\d') THEN CAST(IDADE AS INTEGER) - 400
                WHEN regexp_full_match(IDADE, '[0-3]\d\d') THEN 0 END AS age
    FROM death_records
),
dead AS (
    SELECT *, row_number() OVER () AS id, CAST(CASE WHEN regexp_full_match(DT_SAIDA, '\d{8}') THEN try_strptime(DT_SAIDA, '%Y%m%d') END AS DATE) AS dia
    FROM admission_stays
    WHERE MORTE = 1 AND (starts_with(DIAG_PRINC, 'J10') OR starts_with(DIAG_PRINC, 'J11'))
)
SELECT d.N_AIH, d.uf, d.dia AS data_obito, count(c.dia) AS certidoes,
       count(CASE WHEN starts_with(CAUSABAS, 'J10') OR starts_with(CAUSABAS, 'J11') THEN 1 END) AS certidoes_gripe
FROM dead d LEFT JOIN certificates c
  ON c.dia = d.dia AND CODMUNRES = MUNIC_RES AND age = d.IDADE AND (c.SEXO, d.SEXO) IN (('1', '1'), ('2', '3'))
WHERE d.dia IS NOT NULL
GROUP BY d.N_AIH, d.uf, d.dia, d.id
