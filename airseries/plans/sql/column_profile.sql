WITH cells AS (
    SELECT unnest([
        {'column_name': 'location_id', 'data_type': 'bigint', 'bytes': 8 + 0 * location_id},
        ('sensors_id', 'bigint', 8 + 0 * sensors_id),
        ('location', 'string', strlen(location)),
        ('datetime', 'timestamp', if(datetime IS NULL, NULL, 8)),
        ('lat', 'double', if(NOT isnan(lat), 8, NULL)),
        ('lon', 'double', if(NOT isnan(lon), 8, NULL)),
        ('parameter', 'string', strlen(parameter)),
        ('units', 'string', strlen(units)),
        ('value', 'string', strlen(value)),
        ('month', 'string', strlen(month)),
        ('year', 'bigint', 8 + 0 * year),
        ('ingestion_datetime', 'timestamp', if(ingenstion_datetime IS NULL, NULL, 8))
    ], recursive := true)
    FROM measurements
)
SELECT coalesce(column_name, 'total') AS column_name, data_type,
       count(bytes) AS non_null,
       count(*) - count(bytes) AS nulls,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS logical_bytes,
       CAST(coalesce(sum(bytes), 0) AS DOUBLE) / 1e6 AS megabytes
FROM cells
GROUP BY GROUPING SETS ((cells.column_name, data_type), ())
