-- uses: weather_hourly
SELECT area_id, season, count(*) AS n_hours,
       nullif(corr(solar_mw, ssrd_w_m2), 'NaN') AS corr_solar_ssrd,
       nullif(corr(solar_mw, ssrd_w_m2) FILTER (ssrd_w_m2 > 10), 'NaN') AS corr_solar_ssrd_day,
       nullif(corr(wind_mw, wind_speed_ms), 'NaN') AS corr_wind_speed
FROM weather_hourly
GROUP BY ALL
