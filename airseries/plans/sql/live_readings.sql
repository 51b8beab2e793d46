-- uses: payload_latest_reading, parsed_polls
-- Each distinct live reading as the first poll gave it.
SELECT location_id, ts AS captured_at_utc, poll_id, sensor_id, value AS pm25_value,
       json_extract(document, '$.results') AS results
FROM payload_latest_reading JOIN parsed_polls USING (poll_id, location_id)
QUALIFY poll_id = min(poll_id) OVER (PARTITION BY location_id, ts)
