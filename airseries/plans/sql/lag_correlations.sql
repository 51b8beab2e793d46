-- uses: training_series
WITH pairs AS (
    SELECT now.location_id, lag_hours, now.value AS a, past.value AS b
    FROM (SELECT *, CAST(unnest(range(1, 25)) AS INTEGER) AS lag_hours FROM training_series) now
    LEFT JOIN training_series past
           ON past.location_id = now.location_id AND past.ts = now.ts - to_hours(lag_hours)
)
SELECT location_id, lag_hours, count(a + b) AS n,
       CASE WHEN max(a + 0 * b) - min(a + 0 * b) >= 1e-9 AND max(b + 0 * a) - min(b + 0 * a) >= 1e-9
            THEN corr(a, b) END AS correlation
FROM pairs
GROUP BY ALL
