-- uses: valid_readings
SELECT location_id, date_trunc('hour', ts) AS ts, count(*) AS n, fsum(value) / count(*) AS value
FROM valid_readings
GROUP BY 1, 2
