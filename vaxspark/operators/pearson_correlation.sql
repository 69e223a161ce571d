-- Two-sided p from the finite Student-t series (Abramowitz and Stegun 26.7.3-4)
-- with theta = asin(|r|), for nu = n - 2 degrees of freedom.
SELECT n, r,
       CASE WHEN r IS NULL THEN NULL
            WHEN abs(r) >= 1 THEN 0.0
            WHEN nu % 2 = 0 THEN greatest(0.0, 1 - abs(r) * (
                SELECT sum(exp(lgamma(k + 0.5) - lgamma(0.5) - lgamma(k + 1)) * pow(1 - r * r, k))
                FROM range(0, CAST(nu / 2 AS BIGINT)) t(k)))
            WHEN nu = 1 THEN greatest(0.0, 1 - 2 * asin(abs(r)) / pi())
            ELSE greatest(0.0, 1 - 2 / pi() * (asin(abs(r)) + abs(r) * sqrt(1 - r * r) * (
                SELECT sum(exp(lgamma(k + 1) + lgamma(1.5) - lgamma(k + 1.5)) * pow(1 - r * r, k))
                FROM range(0, CAST((nu - 1) / 2 AS BIGINT)) t(k))))
       END AS p
FROM (
    SELECT n, n - 2 AS nu,
           CASE WHEN n >= 3 AND sx * sy <> 0 THEN greatest(-1.0, least(1.0, cov / (sx * sy))) END AS r
    FROM (
        SELECT count(*) AS n, covar_pop(x, y) AS cov, stddev_pop(x) AS sx, stddev_pop(y) AS sy
        FROM (SELECT CAST(total_doses AS DOUBLE) AS x, CAST(internacoes AS DOUBLE) AS y FROM results
              WHERE total_doses IS NOT NULL AND internacoes IS NOT NULL)
    )
)
