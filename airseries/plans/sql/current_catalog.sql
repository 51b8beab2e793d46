SELECT * FROM station_catalog QUALIFY record_no = max(record_no) OVER (PARTITION BY id)
