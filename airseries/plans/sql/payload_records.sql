-- uses: parsed_polls
WITH elements AS (
    SELECT poll_id, location_id,
           unnest(json_extract(document, '$.results[*]')) AS element,
           generate_subscripts(json_extract(document, '$.results[*]'), 1) AS place
    FROM parsed_polls
    WHERE status_code < 400
), timed AS (
    SELECT *, json_extract_string(element, '$.datetime.utc') AS utc FROM elements
)
SELECT poll_id, CAST(place - 1 AS INTEGER) AS position, location_id,
       json_extract_string(element, '$.parameter.name') AS parameter,
       CASE WHEN regexp_full_match(utc, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d[:.\d]*')
            THEN TRY_CAST(utc AS TIMESTAMP)
            WHEN regexp_full_match(utc, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[:.\d]*[Z+-][:\d]*')
            THEN timezone('UTC', TRY_CAST(utc AS TIMESTAMPTZ)) END AS ts,
       CASE WHEN json_type(element, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(element, '$.value') AS DOUBLE) END AS value,
       CASE WHEN json_type(element, '$.sensorsId') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(element, '$.sensorsId') AS BIGINT) END AS sensor_id
FROM timed
