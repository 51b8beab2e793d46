-- uses: value_autocorrelations
SELECT *, 1.959964 * sqrt((1 + 2 * (sum(acf * acf) OVER shorter - acf * acf)) / n) AS band
FROM value_autocorrelations
WHERE lag <= ceil(10 * log10(n))
WINDOW shorter AS (PARTITION BY location_id ORDER BY lag)
