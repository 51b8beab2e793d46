-- uses: valid_measurements
SELECT location_id, micros // 1000000 AS interval_seconds, count(*) AS occurrences
FROM (SELECT location_id,
             epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY location_id ORDER BY ts) AS micros
      FROM valid_measurements)
WHERE micros IS NOT NULL
GROUP BY ALL
