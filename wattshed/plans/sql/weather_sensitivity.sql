-- uses: weather_hourly, weather_ranks_in_area
SELECT area_id, count(*) AS n_hours,
       nullif(corr(solar_mw, ssrd_w_m2), 'NaN') AS corr_solar_ssrd,
       nullif(corr(solar_mw, ssrd_w_m2) FILTER (ssrd_w_m2 > 10), 'NaN') AS corr_solar_ssrd_day,
       nullif(corr(solar_rank, ssrd_rank), 'NaN') AS spearman_solar_ssrd,
       nullif(corr(wind_mw, wind_speed_ms), 'NaN') AS corr_wind_speed,
       nullif(corr(wind_mw, wind_speed_ms ** 3), 'NaN') AS corr_wind_speed_cubed,
       nullif(corr(wind_rank, speed_rank), 'NaN') AS spearman_wind_speed
FROM weather_hourly JOIN weather_ranks_in_area USING (area_id, datetime_utc)
GROUP BY ALL
