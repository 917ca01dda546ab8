-- uses: weather_hourly
SELECT area_id, count(*) AS n_hours, avg(ssrd_w_m2) AS mean_ssrd_w_m2,
       avg(solar_mw) AS mean_solar_mw, avg(wind_speed_ms) AS mean_wind_speed_ms,
       avg(wind_mw) AS mean_wind_mw
FROM weather_hourly
WHERE month(timezone('Europe/Brussels', datetime_utc)) IN (6, 7, 8)
GROUP BY ALL
