-- uses: prepare_grid, resample_hourly
SELECT area_id, latitude, longitude,
       count(ssrd + solar_mw) AS n_solar, nullif(corr(ssrd, solar_mw), 'NaN') AS corr_solar_ssrd,
       count(wind_speed + wind_mw) AS n_wind,
       nullif(corr(wind_speed, wind_mw), 'NaN') AS corr_wind_speed
FROM prepare_grid
JOIN areas USING (area_id)
LEFT JOIN (SELECT area_id, region AS coverage_region, hour_utc AS valid_time,
                  max(mean_mw) FILTER (source = 'solar') AS solar_mw,
                  max(mean_mw) FILTER (source = 'wind') AS wind_mw
           FROM resample_hourly
           GROUP BY ALL) USING (area_id, coverage_region, valid_time)
GROUP BY ALL
