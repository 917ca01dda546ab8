-- uses: weather_sensitivity_by_season
SELECT area_id, 'weather_corr' AS chart, season,
       list_position(['winter', 'spring', 'summer', 'autumn'], season) AS season_order,
       unnest(['solar', 'wind']) AS source,
       unnest([corr_solar_ssrd, corr_wind_speed]) AS chart_value
FROM weather_sensitivity_by_season
