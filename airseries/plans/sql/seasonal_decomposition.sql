-- uses: forecast_ready_series
WITH smoothed AS (
    SELECT location_id, ts, value,
           CASE WHEN count(*) OVER (w ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING) = 25
                THEN (avg(value) OVER (w ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING)
                      + avg(value) OVER (w ROWS BETWEEN 11 PRECEDING AND 12 FOLLOWING)) / 2
           END AS trend
    FROM forecast_ready_series
    WINDOW w AS (PARTITION BY location_id ORDER BY ts)
    QUALIFY count(*) OVER (PARTITION BY location_id) >= 48
), pattern AS (
    SELECT location_id, hour(ts) AS hour_of_day,
           avg(value - trend) - avg(avg(value - trend)) OVER (PARTITION BY location_id) AS seasonal
    FROM smoothed
    GROUP BY 1, 2
)
SELECT s.*, seasonal, value - trend - seasonal AS remainder
FROM smoothed s JOIN pattern p ON p.location_id = s.location_id AND hour_of_day = hour(ts)
