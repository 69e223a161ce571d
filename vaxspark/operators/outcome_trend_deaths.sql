SELECT sg_uf_paciente, total_doses, obitos,
       intercept + slope * total_doses AS fitted, slope, intercept, r2
FROM (
    SELECT sg_uf_paciente, total_doses, obitos,
           regr_slope(obitos, total_doses) OVER () AS slope,
           regr_intercept(obitos, total_doses) OVER () AS intercept,
           regr_r2(obitos, total_doses) OVER () AS r2
    FROM (SELECT sg_uf_paciente, CAST(sum(total_doses) AS BIGINT) AS total_doses,
                 CAST(sum(obitos) AS BIGINT) AS obitos
          FROM results WHERE sg_uf_paciente IS NOT NULL GROUP BY ALL)
)
ORDER BY sg_uf_paciente
