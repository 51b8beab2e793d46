-- uses: deduplicated_measurements
WITH means AS (
    SELECT location_id, date_trunc('hour', ts) AS ts, count(*) AS n,
           fsum(value) / count(*) AS observed
    FROM deduplicated_measurements
    GROUP BY 1, 2
), grid AS (
    SELECT location_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM means
    GROUP BY location_id
), forward AS (
    SELECT location_id, ts, coalesce(n, 0) AS n, observed,
           coalesce(observed, lag(observed) OVER w, lag(observed, 2) OVER w) AS after_forward
    FROM grid LEFT JOIN means USING (location_id, ts)
    WINDOW w AS (PARTITION BY location_id ORDER BY ts)
), known AS (
    SELECT location_id, ts, after_forward AS value FROM forward WHERE after_forward IS NOT NULL
), bridged AS (
    SELECT f.*,
           CASE WHEN a.ts = f.ts THEN a.value
                WHEN date_diff('hour', a.ts, f.ts) <= 5
                THEN a.value + (b.value - a.value) * date_diff('hour', a.ts, f.ts)
                                                   / date_diff('hour', a.ts, b.ts)
           END AS after_interpolation
    FROM forward f
    ASOF JOIN known a ON a.location_id = f.location_id AND f.ts >= a.ts
    ASOF JOIN known b ON b.location_id = f.location_id AND f.ts <= b.ts
)
SELECT *, coalesce(after_interpolation, lead(after_interpolation) OVER w,
                   lead(after_interpolation, 2) OVER w) AS after_backward
FROM bridged
WINDOW w AS (PARTITION BY location_id ORDER BY ts)
