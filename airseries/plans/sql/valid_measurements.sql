-- uses: parsed_measurements
SELECT * FROM parsed_measurements
WHERE parameter = 'pm25' AND location_id IS NOT NULL AND ts IS NOT NULL
  AND value > 0 AND value <= 500
