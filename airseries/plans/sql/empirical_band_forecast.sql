-- uses: mean_forecast, observed_residuals, realised_volatility
WITH errors AS (
    SELECT location_id, quantile_cont(abs(resid), 0.975) AS critical,
           arg_max(volatility, ts) AS recent_volatility
    FROM observed_residuals JOIN realised_volatility USING (location_id, ts)
    GROUP BY location_id
    HAVING count(*) >= 24
)
SELECT location_id, step, ts, point, critical, recent_volatility,
       point - critical * recent_volatility AS lower, point + critical * recent_volatility AS upper
FROM mean_forecast LEFT JOIN errors USING (location_id)
