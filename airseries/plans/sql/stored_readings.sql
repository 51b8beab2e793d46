SELECT * REPLACE (timezone('UTC', captured_at_utc) AS captured_at_utc) FROM readings
