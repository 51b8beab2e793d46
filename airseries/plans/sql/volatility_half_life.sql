-- uses: observed_residuals
WITH centred AS (
    SELECT location_id, position, count(*) OVER station AS n,
           resid ** 2 - avg(resid ** 2) OVER station AS x,
           max(resid ** 2) OVER station - min(resid ** 2) OVER station >= 1e-9 AS varies
    FROM observed_residuals
    WINDOW station AS (PARTITION BY location_id)
), sums AS (
    SELECT a.location_id, a.n, a.varies, lag, sum(a.x * b.x) AS total
    FROM (SELECT *, CAST(unnest(range(301)) AS INTEGER) AS lag FROM centred) a
    JOIN centred b ON b.location_id = a.location_id AND b.position = a.position - lag
    GROUP BY ALL
), correlations AS (
    SELECT *,
           if(varies, total / first(total) OVER (PARTITION BY location_id ORDER BY lag), NULL) AS r
    FROM sums
)
SELECT location_id, n, min(lag) FILTER (r < 0.5) AS half_life,
       max(r) FILTER (lag = 24) AS acf_24, max(r) FILTER (lag = 72) AS acf_72
FROM correlations
GROUP BY ALL
