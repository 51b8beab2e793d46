-- uses: training_series
WITH pairs AS (
    SELECT location_id,
           unnest(['value', 'value', 'value_lag1', 'value_lag1']) AS column_a,
           unnest(['value', 'value_lag1', 'value', 'value_lag1']) AS column_b,
           unnest([value, value, value_lag1, value_lag1]) AS a,
           unnest([value, value_lag1, value, value_lag1]) AS b
    FROM training_series
)
SELECT location_id, column_a, column_b, count(a + b) AS n,
       CASE WHEN max(a + 0 * b) - min(a + 0 * b) >= 1e-9 AND max(b + 0 * a) - min(b + 0 * a) >= 1e-9
            THEN corr(a, b) END AS correlation
FROM pairs
GROUP BY ALL
