-- uses: observed_residuals
WITH RECURSIVE starts AS (
    SELECT location_id,
           sum(0.94 ** position * resid * resid) / sum(0.94 ** position) AS variance
    FROM observed_residuals
    WHERE position < 75
    GROUP BY ALL
), path AS (
    SELECT location_id, ts, position, resid, omega, alpha, gamma, beta,
           greatest(-30, least(30, omega + beta * ln(variance))) AS h
    FROM observed_residuals JOIN starts USING (location_id) JOIN saved_models USING (location_id)
    WHERE position = 0 AND variance >= 1e-12
    UNION ALL
    SELECT r.location_id, r.ts, r.position, r.resid, omega, alpha, gamma, beta,
           greatest(-30, least(30, omega + alpha * (abs(p.resid) / exp(h / 2) - sqrt(2 / pi()))
                                   + gamma * p.resid / exp(h / 2) + beta * h))
    FROM path p
    JOIN observed_residuals r ON r.location_id = p.location_id AND r.position = p.position + 1
)
SELECT location_id, ts, exp(h / 2) AS sigma, resid / sigma AS z, z * z AS z_squared FROM path
