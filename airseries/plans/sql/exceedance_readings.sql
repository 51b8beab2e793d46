-- uses: valid_measurements
SELECT location_id, sensors_id, ts, ts + INTERVAL 3 HOUR AS local_time, value
FROM valid_measurements
WHERE value > 150
