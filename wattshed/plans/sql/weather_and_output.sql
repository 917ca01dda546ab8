-- uses: weather_hourly
SELECT area_id, datetime_utc, ssrd_w_m2, wind_speed_ms,
       unnest(['solar', 'wind']) AS source,
       unnest([ssrd_w_m2, wind_speed_ms]) AS x,
       unnest([solar_mw, wind_mw]) AS y
FROM weather_hourly
