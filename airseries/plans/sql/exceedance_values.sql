-- uses: exceedance_readings
SELECT location_id, value, count(*) AS occurrences, min(ts) AS first_ts, max(ts) AS last_ts
FROM exceedance_readings
GROUP BY ALL
