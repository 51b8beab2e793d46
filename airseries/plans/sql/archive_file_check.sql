-- uses: parsed_archive
SELECT locationid, year, month, day,
       count(*) AS row_count,
       count(*) FILTER (parameter = 'pm25') AS pm25_rows,
       count(*) - count(ts) AS bad_times,
       count(*) - count(number) AS bad_values,
       count(*) FILTER (location_id IS DISTINCT FROM locationid) AS bad_stations,
       count(*) - count(DISTINCT (location_id, sensors_id, location, datetime, lat, lon,
                                  parameter, units, value)) AS repeated_rows,
       min(ts) AS first_ts,
       max(ts) AS last_ts
FROM parsed_archive
GROUP BY ALL
