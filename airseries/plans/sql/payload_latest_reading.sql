-- uses: payload_records, parsed_polls
SELECT poll_id, location_id, ts, value, sensor_id,
       CAST(count(*) OVER (PARTITION BY poll_id) AS INTEGER) AS candidates,
       CAST(floor((epoch_us(polled_at) - epoch_us(ts)) / 1e6) AS BIGINT) AS age_seconds
FROM payload_records JOIN parsed_polls USING (poll_id, location_id)
WHERE parameter = 'pm25' AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY ts DESC, position) = 1
