-- uses: weather_and_output
WITH moments AS (
    SELECT area_id, source, count(*) AS n_hours,
           avg(y) AS mean_y, avg(ssrd_w_m2) AS mean_a, avg(wind_speed_ms) AS mean_b,
           stddev(y) AS sd_y, stddev(ssrd_w_m2) AS sd_a, stddev(wind_speed_ms) AS sd_b,
           corr(ssrd_w_m2, wind_speed_ms) AS r_ab,
           corr(ssrd_w_m2, y) AS r_ay, corr(wind_speed_ms, y) AS r_by
    FROM weather_and_output
    WHERE y + ssrd_w_m2 + wind_speed_ms IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 24
), standardised AS (
    SELECT *, if(abs(r_ab) <= 0.9999 AND sd_y > 0, 1 - r_ab * r_ab, NULL) AS room,
           (r_ay - r_by * r_ab) / room AS beta_a, (r_by - r_ay * r_ab) / room AS beta_b,
           beta_a * sd_y / sd_a AS coef_ssrd, beta_b * sd_y / sd_b AS coef_speed
    FROM moments
)
SELECT area_id, source, n_hours, mean_y - coef_ssrd * mean_a - coef_speed * mean_b AS intercept_mw,
       coef_ssrd, coef_speed, beta_a * r_ay + beta_b * r_by AS r2
FROM standardised
