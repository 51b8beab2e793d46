-- uses: valid_measurements
SELECT location_id, ts, sensors_id, value,
       count(*) OVER instant AS copies,
       count(DISTINCT value) OVER instant > 1 AS conflicting
FROM valid_measurements
WINDOW instant AS (PARTITION BY location_id, ts)
QUALIFY row_number() OVER (instant ORDER BY loaded_at, sensors_id NULLS LAST, value) = 1
