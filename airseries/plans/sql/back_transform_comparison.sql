-- uses: mean_forecast
SELECT location_id, step, ts, point AS point_exact, point - 1 AS point_expm1,
       exp(log_point) AS point_exp
FROM mean_forecast
