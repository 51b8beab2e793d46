-- uses: value_autocorrelations
WITH RECURSIVE orders AS (
    SELECT location_id, 0 AS lag, n, list(acf ORDER BY lag) AS r,
           CAST([] AS DOUBLE[]) AS phi, CAST(1 AS DOUBLE) AS variance
    FROM value_autocorrelations
    WHERE n > 144
    GROUP BY location_id, n
    UNION ALL
    SELECT location_id, lag + 1, n, r,
           list_append([phi[j] - step * phi[lag + 1 - j] FOR j IN range(1, lag + 1)], step),
           variance * (1 - step * step)
    FROM (SELECT *, (r[lag + 1] - coalesce(
                        list_sum([phi[j] * r[lag + 1 - j] FOR j IN range(1, lag + 1)]), 0
                    )) / variance AS step
          FROM orders
          WHERE lag < 72)
)
SELECT location_id, lag, n, phi[lag] AS pacf, 1.959964 / sqrt(n) AS band FROM orders WHERE lag > 0
