-- uses: forecast_ready_series, training_series
SELECT location_id, ts, s.value AS serving_value, interpolated,
       CASE WHEN t.local_time IS NULL THEN 'absent' WHEN t.value IS NULL THEN 'missing'
            ELSE 'present' END AS training_state,
       t.value AS training_value, s.value - t.value AS difference
FROM forecast_ready_series s LEFT JOIN training_series t USING (location_id, ts)
