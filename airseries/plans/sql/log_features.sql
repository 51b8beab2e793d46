-- uses: training_series
SELECT *, ln(value_imputed + log_offset) AS log_value
FROM (SELECT location_id, ts, CAST(value IS NULL AS INTEGER) AS is_missing,
             coalesce(value, 0) AS value_imputed,
             min(value) OVER (PARTITION BY location_id) / 2 AS log_offset
      FROM training_series)
