-- uses: served_hours
WITH grid AS (
    SELECT location_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM served_hours
    GROUP BY location_id
)
SELECT g.location_id, g.ts,
       if(a.ts = b.ts, a.value,
          a.value + (b.value - a.value) * date_diff('hour', a.ts, g.ts)
                                        / date_diff('hour', a.ts, b.ts)) AS value,
       a.ts <> b.ts AS interpolated
FROM grid g
ASOF JOIN served_hours a ON a.location_id = g.location_id AND g.ts >= a.ts
ASOF JOIN served_hours b ON b.location_id = g.location_id AND g.ts <= b.ts
