-- uses: training_series
WITH runs AS (
    SELECT *, count(*) FILTER (NOT high) OVER (PARTITION BY location_id ORDER BY ts) AS run
    FROM (SELECT *, coalesce(value > 150 + 1e-9, false) AS high FROM training_series)
)
SELECT location_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hours,
       max(value) AS peak_value, avg(value) AS mean_value,
       if(count(*) <= 2, 'spike', 'sustained') AS kind
FROM runs
WHERE high
GROUP BY location_id, run
