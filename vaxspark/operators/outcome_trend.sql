SELECT sg_uf_paciente, total_doses, internacoes,
       intercept + slope * total_doses AS fitted, slope, intercept, r2
FROM (
    SELECT sg_uf_paciente, total_doses, internacoes,
           regr_slope(internacoes, total_doses) OVER () AS slope,
           regr_intercept(internacoes, total_doses) OVER () AS intercept,
           regr_r2(internacoes, total_doses) OVER () AS r2
    FROM (SELECT sg_uf_paciente, CAST(sum(total_doses) AS BIGINT) AS total_doses,
                 CAST(sum(internacoes) AS BIGINT) AS internacoes
          FROM results WHERE sg_uf_paciente IS NOT NULL GROUP BY ALL)
)
ORDER BY sg_uf_paciente
