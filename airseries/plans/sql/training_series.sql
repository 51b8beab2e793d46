-- uses: gap_repair_steps
SELECT location_id, ts, ts + INTERVAL 3 HOUR AS local_time, after_backward AS value,
       lag(after_backward) OVER w AS value_lag1
FROM gap_repair_steps
WINDOW w AS (PARTITION BY location_id ORDER BY ts)
QUALIFY row_number() OVER w > 1
