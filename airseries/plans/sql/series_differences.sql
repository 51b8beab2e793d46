-- uses: forecast_ready_series
SELECT a.location_id, lag_hours, a.ts, a.value - b.value AS difference
FROM (SELECT *, unnest([1, 24]) AS lag_hours FROM forecast_ready_series) a
JOIN forecast_ready_series b ON b.location_id = a.location_id AND b.ts = a.ts - to_hours(lag_hours)
