-- uses: forecast_ready_series
WITH runs AS (
    SELECT *, count(*) FILTER (NOT interpolated) OVER (PARTITION BY location_id ORDER BY ts) AS run
    FROM forecast_ready_series
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY location_id, run) - 1 AS gap FROM runs
)
SELECT location_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS grid_hours,
       count(*) FILTER (NOT interpolated) AS observed_hours,
       100 * count(*) FILTER (NOT interpolated) / count(*) AS reliability_pct,
       max(gap) AS longest_gap_hours
FROM sized
GROUP BY ALL
