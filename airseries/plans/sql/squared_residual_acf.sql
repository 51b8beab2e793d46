-- uses: standardized_residuals
WITH centred AS (
    SELECT location_id, row_number() OVER (station ORDER BY ts) AS t, count(*) OVER station AS n,
           z_squared - avg(z_squared) OVER station AS x
    FROM standardized_residuals
    WINDOW station AS (PARTITION BY location_id)
    QUALIFY max(z_squared) OVER station - min(z_squared) OVER station >= 1e-9
), sums AS (
    SELECT a.location_id, lag, a.n, sum(a.x * b.x) AS total
    FROM (SELECT *, CAST(unnest(range(73)) AS INTEGER) AS lag FROM centred) a
    JOIN centred b ON b.location_id = a.location_id AND b.t = a.t - lag
    GROUP BY ALL
), correlations AS (
    SELECT location_id, lag, n,
           total / first(total) OVER (PARTITION BY location_id ORDER BY lag) AS acf
    FROM sums
    QUALIFY lag > 0
)
SELECT *, 1.959964 * sqrt((1 + 2 * (sum(acf * acf) OVER shorter - acf * acf)) / n) AS band
FROM correlations
WINDOW shorter AS (PARTITION BY location_id ORDER BY lag)
