-- uses: gap_repair_steps
WITH runs AS (
    SELECT *, count(observed) OVER w AS run,
           lag(observed) OVER w AS earlier, lead(observed) OVER w AS later
    FROM gap_repair_steps
    WINDOW w AS (PARTITION BY location_id ORDER BY ts)
)
SELECT location_id, min(ts) AS gap_start, count(*) AS hours,
       max(earlier) AS value_before, max(later) AS value_after,
       count(after_forward) AS forward_filled,
       count(after_interpolation) - count(after_forward) AS interpolated,
       count(after_backward) - count(after_interpolation) AS backward_filled,
       count(*) - count(after_backward) AS left_missing
FROM runs
WHERE observed IS NULL
GROUP BY location_id, run
