-- uses: fitted_values
SELECT location_id, ts, row_number() OVER (PARTITION BY location_id ORDER BY ts) - 1 AS position,
       10 * residual AS resid
FROM fitted_values
WHERE is_missing = 0 AND residual IS NOT NULL
