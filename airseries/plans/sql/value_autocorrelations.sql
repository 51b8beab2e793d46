-- uses: training_series
WITH centred AS (
    SELECT location_id, row_number() OVER (station ORDER BY ts) AS t, count(*) OVER station AS n,
           value - avg(value) OVER station AS x
    FROM training_series
    WHERE value IS NOT NULL
    WINDOW station AS (PARTITION BY location_id)
    QUALIFY max(value) OVER station - min(value) OVER station >= 1e-9
), sums AS (
    SELECT a.location_id, lag, a.n, sum(a.x * b.x) AS total
    FROM (SELECT *, CAST(unnest(range(73)) AS INTEGER) AS lag FROM centred) a
    JOIN centred b ON b.location_id = a.location_id AND b.t = a.t - lag
    GROUP BY ALL
)
SELECT location_id, lag, n, total / first(total) OVER (PARTITION BY location_id ORDER BY lag) AS acf
FROM sums
QUALIFY lag > 0
