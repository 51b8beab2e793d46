-- uses: log_features
WITH adjusted AS (
    SELECT *, log_value - missing_coef * is_missing AS u
    FROM log_features JOIN saved_models USING (location_id)
), predicted AS (
    SELECT *, lag(u, 24) OVER w + ar1 * (lag(u, 1) OVER w - lag(u, 25) OVER w)
                                + ar2 * (lag(u, 2) OVER w - lag(u, 26) OVER w)
                                + missing_coef * is_missing AS predicted_log
    FROM adjusted
    WINDOW w AS (PARTITION BY location_id ORDER BY ts)
)
SELECT location_id, ts, if(is_missing = 0, value_imputed, NULL) AS value, is_missing, predicted_log,
       log_value - predicted_log AS residual, exp(predicted_log) - log_offset AS fitted
FROM predicted
