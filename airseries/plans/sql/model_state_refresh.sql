-- uses: forecast_ready_series
SELECT location_id, CAST(row_number() OVER (station ORDER BY ts DESC) - 1 AS INTEGER) AS hours_back,
       ts, ln(value + 0.005) AS state_value, ar1, ar2
FROM forecast_ready_series JOIN saved_models USING (location_id)
WINDOW station AS (PARTITION BY location_id)
QUALIFY hours_back < 26 AND count(*) OVER station >= 26
