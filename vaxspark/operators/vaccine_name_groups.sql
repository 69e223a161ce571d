-- Every name is compared with every other.
WITH RECURSIVE names AS (
    SELECT ds_vacina, lower(trim(ds_vacina, ' ')) AS name, count(*) AS n,
           contains(upper(ds_vacina), 'INFLUENZA') OR contains(upper(ds_vacina), 'GRIPE') AS passes
    FROM dose_records WHERE ds_vacina IS NOT NULL GROUP BY ALL
),
links AS (
    SELECT a.ds_vacina AS a, b.ds_vacina AS b
    FROM names a JOIN names b
      ON a.name = b.name OR (length(a.name) >= 10 AND length(b.name) >= 10 AND abs(length(a.name) - length(b.name)) <= 2
         AND levenshtein(translate(a.name, 'áâãàäéêèíóôõúç–', '123456789!@#$%&'), translate(b.name, 'áâãàäéêèíóôõúç–', '123456789!@#$%&')) <= 2)
),
reached AS (SELECT a, a AS b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b)
SELECT r.a AS ds_vacina, arg_min(o.ds_vacina, (-o.n, o.ds_vacina)) AS grupo, any_value(m.n) AS total_doses,
       any_value(m.passes) AS passa_filtro, NOT any_value(m.passes) AND bool_or(o.passes) AS perdida
FROM reached r JOIN names m ON m.ds_vacina = r.a JOIN names o ON o.ds_vacina = r.b
GROUP BY r.a
