-- uses: served_points, dashboard_status
WITH peaks AS (
    SELECT location_id, max(point) AS peak, min(ts) AS peak_ts
    FROM (SELECT *, ln(point + 0.005) AS u FROM served_points
          QUALIFY u >= max(u) OVER (PARTITION BY location_id) - 1e-9)
    GROUP BY ALL
)
SELECT location_id, 'Friday, 02 Jan 2026' AS date_label, '03:30' AS clock_label,
       strftime(latest_ts + INTERVAL 3 HOUR, '%d %b, %H:%M') AS latest_label,
       printf('%.2f µg/m³', round_even(current_value * 100, 0) / 100) AS current_label,
       printf('%.1f µg/m³', round_even(peak * 10, 0) / 10 + 0.0) AS peak_label,
       strftime(peak_ts + INTERVAL 3 HOUR, '%H:00') AS peak_hour_label,
       concat(if(peak * 10 > 350.5, 'Advisory: PM2.5 is forecast to reach an unhealthy level. ',
                 'No advisory: PM2.5 is forecast to stay below the unhealthy level. '),
              advice) AS outlook
FROM peaks JOIN dashboard_status USING (location_id)
