-- Every measurement with its value as a number and its times as UTC wall clock.
SELECT location_id, sensors_id, parameter, year, month,
       timezone('UTC', datetime) AS ts,
       timezone('UTC', ingenstion_datetime) AS loaded_at,
       CASE WHEN regexp_full_match(value, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(value AS DOUBLE))
            THEN TRY_CAST(value AS DOUBLE) END AS value
FROM measurements
