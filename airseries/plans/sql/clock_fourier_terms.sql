-- uses: observed_residuals
SELECT location_id, ts,
       sin(2 * pi() * (hours % 24) / 24) AS sin24, cos(2 * pi() * (hours % 24) / 24) AS cos24,
       sin(2 * pi() * (hours % 168) / 168) AS sin168, cos(2 * pi() * (hours % 168) / 168) AS cos168
FROM (SELECT *, epoch(ts) / 3600 AS hours FROM observed_residuals)
