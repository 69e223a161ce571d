SELECT uf AS sg_uf_paciente,
       CASE WHEN age IS NULL THEN NULL
            WHEN age < 5 THEN '0-4' WHEN age < 12 THEN '5-11' WHEN age < 18 THEN '12-17'
            WHEN age < 30 THEN '18-29' WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49'
            WHEN age < 60 THEN '50-59' ELSE '60+' END AS faixa_etaria,
       count(*) AS obitos
FROM (
    SELECT uf,
           CASE WHEN NOT regexp_full_match(IDADE, '[0-5]\d\d') OR IDADE IS NULL THEN NULL
                WHEN substr(IDADE, 1, 1) = '4' THEN CAST(substr(IDADE, 2, 2) AS INTEGER)
                WHEN substr(IDADE, 1, 1) = '5' THEN CAST(substr(IDADE, 2, 2) AS INTEGER) + 100
                ELSE 0 END AS age
    FROM death_records
    WHERE starts_with(CAUSABAS, 'J10') OR starts_with(CAUSABAS, 'J11')
)
GROUP BY ALL
