-- uses: parsed_measurements
WITH judged AS (
    SELECT location_id, ts,
           CASE WHEN parameter IS DISTINCT FROM 'pm25' THEN 'other_parameter'
                WHEN ts IS NULL THEN 'no_time'
                WHEN value IS NULL THEN 'unreadable'
                WHEN value < 0 THEN 'negative'
                WHEN value = 0 THEN 'zero'
                WHEN value > 500 THEN 'above_500' END AS rejection
    FROM parsed_measurements
    WHERE location_id IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location_id, ts, rejection) AS copy FROM judged
)
SELECT location_id, coalesce(rejection, if(copy = 1, 'kept', 'duplicate')) AS outcome,
       count(*) AS row_count
FROM numbered
GROUP BY ALL
