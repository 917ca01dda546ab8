-- uses: weather_hourly
SELECT area_id, datetime_utc,
       rank() OVER (ORDER BY round(solar_mw, 6) NULLS LAST) AS solar_rank,
       rank() OVER (ORDER BY round(ssrd_w_m2, 6) NULLS LAST) AS ssrd_rank,
       rank() OVER (ORDER BY round(wind_mw, 6) NULLS LAST) AS wind_rank,
       rank() OVER (ORDER BY round(wind_speed_ms, 6) NULLS LAST) AS speed_rank
FROM weather_hourly
