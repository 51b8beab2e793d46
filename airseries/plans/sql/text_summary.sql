WITH counts AS (
    SELECT location_id, column_name, text, count(text) AS occurrences
    FROM (SELECT location_id,
                 unnest(['location', 'parameter', 'units', 'value', 'month']) AS column_name,
                 unnest([location, parameter, units, value, month]) AS text
          FROM measurements
          WHERE location_id IS NOT NULL)
    GROUP BY ALL
)
SELECT location_id, column_name, CAST(sum(occurrences) AS BIGINT) AS n,
       count(text) AS distinct_values,
       first(text ORDER BY occurrences DESC, text) AS top_value,
       nullif(max(occurrences), 0) AS top_count
FROM counts
GROUP BY ALL
