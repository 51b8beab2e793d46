-- uses: observed_residuals
SELECT location_id, ts, position,
       sin(2 * pi() * position / 24) AS sin24, cos(2 * pi() * position / 24) AS cos24,
       sin(2 * pi() * position / 168) AS sin168, cos(2 * pi() * position / 168) AS cos168
FROM observed_residuals
