-- uses: payload_latest_reading, parsed_polls, stored_readings
WITH judged AS (
    SELECT location_id, polled_at,
           CASE WHEN status_code IS NULL THEN 'no_response'
                WHEN status_code >= 400 THEN 'http_error'
                WHEN document IS NULL THEN 'malformed'
                WHEN ts IS NULL THEN 'no_pm25'
                WHEN EXISTS (FROM stored_readings r
                             WHERE r.location_id = p.location_id AND r.captured_at_utc = l.ts)
                THEN 'already_stored'
                WHEN poll_id > min(poll_id) OVER (PARTITION BY location_id, ts) THEN 'repeat'
                ELSE 'inserted' END AS outcome
    FROM parsed_polls p LEFT JOIN payload_latest_reading l USING (poll_id, location_id)
)
SELECT location_id, outcome, count(*) AS polls, max(polled_at) AS last_polled_at
FROM judged
GROUP BY ALL
