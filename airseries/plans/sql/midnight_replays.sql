-- uses: forecast_ready_series
-- The served forecast from every observed midnight, beside the observed value of each hour.
WITH RECURSIVE steps AS (
    SELECT location_id, ts AS origin, 0 AS step, ar1, ar2,
           list_reverse(list(ln(value + 0.005)) OVER recent) AS u
    FROM forecast_ready_series JOIN saved_models USING (location_id)
    WINDOW recent AS (PARTITION BY location_id ORDER BY ts ROWS 25 PRECEDING)
    QUALIFY hour(ts) = 0 AND NOT interpolated AND len(u) = 26
    UNION ALL
    SELECT location_id, origin, step + 1, ar1, ar2,
           list_prepend(u[24] + ar1 * (u[1] - u[25]) + ar2 * (u[2] - u[26]), u)
    FROM steps
    WHERE step < 24
)
SELECT f.location_id, origin, step, exp(u[1]) - 0.005 AS point,
       if(interpolated, NULL, value) AS actual
FROM steps f
LEFT JOIN forecast_ready_series s ON s.location_id = f.location_id AND ts = origin + to_hours(step)
WHERE step > 0
