-- uses: current_catalog, dashboard_status, data_reliability
SELECT provider, count(*) AS stations, count(saved_at) AS with_model,
       count(*) FILTER (freshness = 'Active') AS active,
       count(*) FILTER (freshness = 'Delayed') AS delayed,
       count(*) FILTER (freshness = 'Offline') AS offline,
       count(*) - count(freshness) AS no_data,
       count(*) FILTER (status = 'Unhealthy') AS unhealthy,
       100 * sum(observed_hours) / sum(grid_hours) AS reliability_pct
FROM (SELECT id AS location_id, coalesce(provider.name, '(none)') AS provider FROM current_catalog)
LEFT JOIN saved_models USING (location_id)
LEFT JOIN dashboard_status USING (location_id)
LEFT JOIN data_reliability USING (location_id)
GROUP BY ALL
