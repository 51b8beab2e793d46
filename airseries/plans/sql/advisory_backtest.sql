-- uses: midnight_replays
SELECT location_id, count(*) AS origins,
       count(*) FILTER (advisory AND event) AS hits,
       count(*) FILTER (advisory AND NOT event) AS false_alarms,
       count(*) FILTER (NOT advisory AND event) AS misses,
       count(*) FILTER (NOT advisory AND NOT event) AS quiet
FROM (SELECT location_id, max(point) * 10 > 350.5 AS advisory, max(actual) > 35 + 1e-9 AS event
      FROM midnight_replays
      WHERE step <= 12
      GROUP BY location_id, origin
      HAVING count(actual) > 0)
GROUP BY ALL
