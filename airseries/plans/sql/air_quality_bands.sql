-- uses: valid_readings
WITH banded AS (
    SELECT location_id, 'chart' AS scale,
           CASE WHEN value <= 12 THEN 'Healthy' WHEN value <= 35.4 THEN 'Moderate'
                WHEN value <= 150 THEN 'Unhealthy' ELSE 'Off scale' END AS band
    FROM valid_readings
    UNION ALL
    SELECT location_id, 'index',
           CASE WHEN value <= 50 THEN 'Good' WHEN value <= 100 THEN 'Satisfactory'
                WHEN value <= 200 THEN 'Moderately polluted' WHEN value <= 300 THEN 'Poor'
                WHEN value <= 400 THEN 'Very Poor' ELSE 'Severe' END
    FROM valid_readings
)
SELECT location_id, scale, band, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY location_id, scale) AS share
FROM banded
GROUP BY location_id, scale, band
