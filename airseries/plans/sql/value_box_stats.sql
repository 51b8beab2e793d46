-- uses: typed_measurements
WITH raw AS (
    SELECT location_id, value FROM typed_measurements
    WHERE location_id IS NOT NULL AND value IS NOT NULL
), boxes AS (
    SELECT location_id, count(*) AS n, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM raw
    GROUP BY ALL
), fenced AS (
    SELECT *, value < q1 - 1.5 * (q3 - q1) - 1e-9 AS low,
           value > q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM raw JOIN boxes USING (location_id)
)
SELECT location_id, n, q1, median, q3,
       least(q1, min(value) FILTER (NOT low AND NOT high)) AS whisker_low,
       greatest(q3, max(value) FILTER (NOT low AND NOT high)) AS whisker_high,
       count(*) FILTER (low) AS outliers_low,
       count(*) FILTER (high) AS outliers_high
FROM fenced
GROUP BY location_id, n, q1, median, q3
