-- uses: model_state_refresh
-- The exact part of the dashboard's forecast: its hours and points, without the sampled band.
WITH RECURSIVE steps AS (
    SELECT location_id, 0 AS step, max(ts) AS last_ts, ar1, ar2,
           list(state_value ORDER BY hours_back) AS u
    FROM model_state_refresh
    GROUP BY location_id, ar1, ar2
    UNION ALL
    SELECT location_id, step + 1, last_ts, ar1, ar2,
           list_prepend(u[24] + ar1 * (u[1] - u[25]) + ar2 * (u[2] - u[26]), u)
    FROM steps
    WHERE step < 12
)
SELECT location_id, step, last_ts + to_hours(step) AS ts, exp(u[1]) - 0.005 AS point
FROM steps
WHERE step > 0
