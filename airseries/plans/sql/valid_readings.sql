-- uses: stored_readings
SELECT location_id, captured_at_utc AS ts, pm25_value AS value
FROM stored_readings
WHERE location_id IS NOT NULL AND captured_at_utc IS NOT NULL AND pm25_value BETWEEN 0 AND 500
