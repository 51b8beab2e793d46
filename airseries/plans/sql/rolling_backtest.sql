-- uses: midnight_replays
SELECT location_id, step, count(*) AS n, avg(abs(point - actual)) AS mae,
       sqrt(avg((point - actual) ** 2)) AS rmse, avg(point - actual) AS bias,
       avg(abs(point - actual)) FILTER (actual > 150 + 1e-9) AS tail_mae
FROM midnight_replays
WHERE actual IS NOT NULL
GROUP BY ALL
