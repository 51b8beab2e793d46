-- uses: parsed_measurements
SELECT location_id, parameter, count(value) AS n, count(*) - count(value) AS missing,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM parsed_measurements
WHERE location_id IS NOT NULL AND parameter IS NOT NULL
GROUP BY ALL
