-- uses: gap_repair_steps
SELECT location_id, ts, after_backward AS value, count(after_backward) OVER week AS n,
       avg(after_backward) OVER week AS weekly_mean
FROM gap_repair_steps
WINDOW week AS (PARTITION BY location_id ORDER BY ts ROWS 167 PRECEDING)
