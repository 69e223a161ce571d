SELECT regiao,
       min(age) AS min,
       CAST(min(CASE WHEN pos = floor((n - 1) * 0.25 + 0.5) THEN age END) AS DOUBLE) AS q1,
       (min(CASE WHEN pos = floor((n - 1) / 2) THEN age END)
        + min(CASE WHEN pos = ceil((n - 1) / 2) THEN age END)) / 2.0 AS median,
       CAST(min(CASE WHEN pos = floor((n - 1) * 0.75 + 0.5) THEN age END) AS DOUBLE) AS q3,
       max(age) AS max
FROM (
    SELECT regiao, nu_idade_paciente AS age,
           row_number() OVER (PARTITION BY regiao ORDER BY nu_idade_paciente) - 1 AS pos,
           count(*) OVER (PARTITION BY regiao) AS n
    FROM prepared
)
GROUP BY regiao
