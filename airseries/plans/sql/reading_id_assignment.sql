-- uses: parsed_archive, stored_readings
WITH candidates AS (
    SELECT DISTINCT ON (location_id, ts) location_id, ts AS captured_at_utc, number AS pm25_value
    FROM parsed_archive
    WHERE year = 2025 AND parameter = 'pm25' AND location_id IS NOT NULL AND ts IS NOT NULL
    ORDER BY sensors_id NULLS LAST, number NULLS LAST
)
SELECT (SELECT coalesce(max(id), 0) FROM stored_readings)
           + row_number() OVER (ORDER BY captured_at_utc, location_id) AS id,
       location_id, captured_at_utc, pm25_value
FROM candidates ANTI JOIN stored_readings USING (location_id, captured_at_utc)
