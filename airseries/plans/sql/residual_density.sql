-- uses: standardized_residuals
WITH spans AS (
    SELECT location_id, min(z_squared) AS low, max(z_squared) AS high,
           stddev_samp(z_squared) * pow(count(*), -0.2) AS bandwidth,
           CAST(unnest(range(1, 201)) AS INTEGER) AS point
    FROM standardized_residuals
    GROUP BY location_id
    HAVING max(z_squared) - min(z_squared) >= 1e-9
), points AS (
    SELECT location_id, point, low + (high - low) * (point - 1) / 199 AS x, bandwidth FROM spans
)
SELECT location_id, point, x, bandwidth,
       avg(exp(-pow((x - z_squared) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
FROM points JOIN standardized_residuals USING (location_id)
GROUP BY ALL
