-- uses: parsed_archive, stored_readings
WITH archive AS (
    SELECT DISTINCT ON (location_id, ts) location_id, ts, number AS archived, true AS in_archive
    FROM parsed_archive
    WHERE parameter = 'pm25' AND location_id IS NOT NULL AND ts IS NOT NULL
    ORDER BY sensors_id NULLS LAST, number NULLS LAST
), store AS (
    SELECT DISTINCT ON (location_id, captured_at_utc) location_id, captured_at_utc AS ts,
           if(isnan(pm25_value), NULL, pm25_value) AS kept, true AS in_store
    FROM stored_readings
    ORDER BY id
), periods AS (
    SELECT location_id, min(ts) AS first_ts, max(ts) AS last_ts FROM archive GROUP BY ALL
), pairs AS (
    SELECT *, coalesce(abs(archived - kept) <= 1e-9, archived IS NULL AND kept IS NULL) AS agree
    FROM archive FULL JOIN store USING (location_id, ts)
)
SELECT location_id, first_ts, last_ts,
       count(*) FILTER (in_archive AND in_store AND agree) AS matching,
       count(*) FILTER (in_archive AND in_store AND NOT agree) AS differing,
       count(*) FILTER (in_store IS NULL) AS archive_only,
       count(*) FILTER (in_archive IS NULL AND ts BETWEEN first_ts AND last_ts) AS store_only
FROM pairs JOIN periods USING (location_id)
GROUP BY ALL
