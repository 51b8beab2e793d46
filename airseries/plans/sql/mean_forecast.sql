-- uses: log_features
WITH RECURSIVE steps AS (
    SELECT location_id, 0 AS step, max(ts) AS last_ts, ar1, ar2, log_offset,
           list(log_value - missing_coef * is_missing ORDER BY ts DESC)[:26] AS u
    FROM log_features JOIN saved_models USING (location_id)
    GROUP BY location_id, ar1, ar2, log_offset
    HAVING count(*) >= 26
    UNION ALL
    SELECT location_id, step + 1, last_ts, ar1, ar2, log_offset,
           list_prepend(u[24] + ar1 * (u[1] - u[25]) + ar2 * (u[2] - u[26]), u)
    FROM steps
    WHERE step < 24
)
SELECT location_id, step, last_ts + to_hours(step) AS ts, u[1] AS log_point,
       exp(u[1]) - log_offset AS point
FROM steps
WHERE step > 0
