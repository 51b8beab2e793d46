-- uses: parsed_measurements
SELECT location_id, sensors_id, ts, ts + INTERVAL 3 HOUR AS local_time,
       loaded_at + INTERVAL 3 HOUR AS ingestion_local_time, value
FROM parsed_measurements
WHERE parameter = 'pm25'
