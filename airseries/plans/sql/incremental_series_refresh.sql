-- uses: valid_readings, reading_id_assignment, forecast_ready_series
WITH means AS (
    SELECT location_id, date_trunc('hour', ts) AS ts, avg(value) AS value
    FROM (SELECT * FROM valid_readings
          UNION ALL
          SELECT location_id, captured_at_utc, pm25_value FROM reading_id_assignment
          WHERE pm25_value BETWEEN 0 AND 500)
    GROUP BY 1, 2
), grid AS (
    SELECT location_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM means
    GROUP BY location_id
), renewed AS (
    SELECT g.location_id, g.ts, a.ts <> b.ts AS interpolated,
           if(a.ts = b.ts, a.value,
              a.value + (b.value - a.value) * date_diff('hour', a.ts, g.ts)
                                            / date_diff('hour', a.ts, b.ts)) AS value
    FROM grid g
    ASOF JOIN means a ON a.location_id = g.location_id AND g.ts >= a.ts
    ASOF JOIN means b ON b.location_id = g.location_id AND g.ts <= b.ts
)
SELECT location_id, ts, if(was.value IS NULL, 'inserted', 'updated') AS change,
       was.value AS old_value, renewed.value AS new_value, renewed.interpolated
FROM renewed LEFT JOIN forecast_ready_series was USING (location_id, ts)
WHERE was.value IS NULL OR abs(renewed.value - was.value) > 1e-9
   OR was.interpolated <> renewed.interpolated
