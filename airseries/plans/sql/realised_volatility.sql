-- uses: observed_residuals
SELECT location_id, ts, count(*) OVER recent AS n,
       if(count(*) OVER recent >= 24, avg(abs(resid)) OVER recent, NULL) AS volatility
FROM observed_residuals
WINDOW recent AS (PARTITION BY location_id ORDER BY ts ROWS 71 PRECEDING)
