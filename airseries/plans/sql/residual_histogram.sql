-- uses: standardized_residuals
WITH measured AS (
    SELECT location_id, unnest(['z', 'z_squared']) AS measure, unnest([z, z_squared]) AS x
    FROM standardized_residuals
), bins AS (
    SELECT location_id, measure, count(*) AS total, min(x) AS low, (max(x) - min(x)) / 50 AS width,
           CAST(unnest(range(1, 51)) AS INTEGER) AS bin
    FROM measured
    GROUP BY location_id, measure
    HAVING max(x) - min(x) >= 1e-9
), edges AS (
    SELECT *, low + (bin - 1) * width AS bin_low, low + bin * width AS bin_high FROM bins
)
SELECT location_id, measure, bin, bin_low, bin_high,
       count(*) FILTER (x >= bin_low AND (x < bin_high OR bin = 50)) AS n,
       n / (total * width) AS density
FROM edges JOIN measured USING (location_id, measure)
GROUP BY location_id, measure, bin, bin_low, bin_high, total, width
