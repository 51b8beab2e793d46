-- uses: fitted_values
WITH centred AS (
    SELECT location_id, residual AS e, count(*) OVER station AS n,
           row_number() OVER (station ORDER BY ts) AS t,
           residual - avg(residual) OVER station AS x,
           lag(residual) OVER (station ORDER BY ts) - avg(residual) OVER station AS previous
    FROM fitted_values
    WHERE residual IS NOT NULL
    WINDOW station AS (PARTITION BY location_id)
), moments AS (
    SELECT location_id, n, avg(x ** 3) / avg(x ** 2) ** 1.5 AS skewness,
           avg(x ** 4) / avg(x ** 2) ** 2 - 3 AS excess_kurtosis,
           sum(x * previous) / sum(x * x) AS r,
           sum(e * e) FILTER (t <= round(n / 3)) AS early,
           sum(e * e) FILTER (t > n - round(n / 3)) AS late
    FROM centred
    GROUP BY location_id, n
    HAVING n >= 3 AND avg(x * x) >= 1e-12
)
SELECT location_id, n, skewness, excess_kurtosis,
       n / 6 * (skewness ** 2 + excess_kurtosis ** 2 / 4) AS jarque_bera,
       exp(-jarque_bera / 2) AS jarque_bera_p,
       n * (n + 2) * r * r / (n - 1) AS ljung_box_1,
       if(early >= 1e-12, late / early, NULL) AS variance_ratio
FROM moments
