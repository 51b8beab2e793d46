-- uses: area_catalog
SELECT id, name, row_number() OVER (ORDER BY id) AS position FROM area_catalog
