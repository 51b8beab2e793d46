-- Every archive row with empty text as null, its instant as `ts` and its value as `number`.
SELECT * REPLACE (nullif(location, '') AS location, nullif(datetime, '') AS datetime,
                  nullif(parameter, '') AS parameter, nullif(units, '') AS units,
                  nullif(value, '') AS value),
       CASE WHEN regexp_full_match(datetime, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d[:.\d]*')
            THEN TRY_CAST(datetime AS TIMESTAMP)
            WHEN regexp_full_match(datetime,
                                   '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[:.\d]*[Z+-][:\d]*')
            THEN timezone('UTC', TRY_CAST(datetime AS TIMESTAMPTZ)) END AS ts,
       CASE WHEN regexp_full_match(value, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(value AS DOUBLE))
            THEN TRY_CAST(value AS DOUBLE) END AS number
FROM archive_rows
