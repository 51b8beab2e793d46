-- uses: served_hours
SELECT location_id, ts AS latest_ts, value AS current_value,
       CASE WHEN value * 100 <= 1200.5 THEN 'Good' WHEN value * 100 <= 3500.5 THEN 'Moderate'
            ELSE 'Unhealthy' END AS status,
       CASE status WHEN 'Good' THEN 'Safe for all outdoor activities.'
                   WHEN 'Moderate' THEN 'Sensitive groups should reduce exertion.'
                   ELSE 'Avoid prolonged outdoor exposure.' END AS advice,
       date_diff('second', ts, TIMESTAMP '2026-01-02 00:30:00') / 3600 AS age_hours,
       CASE WHEN age_hours < 1.5 THEN 'Active' WHEN age_hours < 3 THEN 'Delayed'
            ELSE 'Offline' END AS freshness,
       strftime(ts, '%d %b, %H:%M') AS hour_label
FROM served_hours
QUALIFY ts = max(ts) OVER (PARTITION BY location_id)
