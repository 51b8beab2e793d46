-- Each poll once, with its body as a JSON `document` if that is one object.
SELECT DISTINCT poll_id, location_id, timezone('UTC', polled_at) AS polled_at, status_code,
       CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS document
FROM live_payloads
