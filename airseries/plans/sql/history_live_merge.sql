-- uses: stored_readings, reading_id_assignment, live_readings
WITH backfilled AS (
    SELECT id, location_id, captured_at_utc, pm25_value, raw_json IS NOT NULL AS has_raw_json,
           'stored' AS origin
    FROM stored_readings
    UNION ALL
    SELECT *, false, 'archive' FROM reading_id_assignment
)
SELECT * FROM backfilled
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM backfilled)
           + row_number() OVER (ORDER BY captured_at_utc, location_id),
       location_id, captured_at_utc, pm25_value, true, 'live'
FROM live_readings ANTI JOIN backfilled USING (location_id, captured_at_utc)
