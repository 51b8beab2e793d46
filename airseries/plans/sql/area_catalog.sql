-- uses: current_catalog
SELECT * FROM current_catalog
WHERE coordinates.longitude BETWEEN 35.782471 AND 39.924316
  AND coordinates.latitude BETWEEN -1.988126 AND 0.834931
