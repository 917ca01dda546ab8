-- uses: clean_weather, resample_hourly
SELECT area_id, datetime_utc,
       ['winter', 'spring', 'summer', 'autumn'][month(datetime_local) % 12 // 3 + 1] AS season,
       s.mean_mw AS solar_mw, w.mean_mw AS wind_mw, ssrd_w_m2, wind_speed_ms
FROM (SELECT *, datetime_utc AS hour_utc, timezone('Europe/Brussels', datetime_utc) AS datetime_local
      FROM clean_weather)
JOIN areas USING (area_id)
JOIN resample_hourly s USING (area_id, region, hour_utc)
JOIN resample_hourly w USING (area_id, region, hour_utc)
WHERE region = zoom_region AND s.source = 'solar' AND w.source = 'wind'
