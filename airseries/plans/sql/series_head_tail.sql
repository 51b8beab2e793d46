-- uses: training_series
SELECT location_id, ts,
       row_number() OVER (PARTITION BY location_id ORDER BY ts) AS position,
       row_number() OVER (PARTITION BY location_id ORDER BY ts DESC) AS from_end,
       value
FROM training_series
QUALIFY position <= 5 OR from_end <= 30
