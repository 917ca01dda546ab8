-- uses: coverage_by_hour_season
SELECT area_id, season, hour,
       list_position(['winter', 'spring', 'summer', 'autumn'], season) AS season_order,
       (row_number() OVER (PARTITION BY area_id ORDER BY season_order, hour))::INTEGER AS position,
       mean_coverage, mean_load_mw, mean_solar_mw, mean_wind_mw,
       mean_solar_mw + mean_wind_mw AS stacked_mw,
       season || hour IN ('summer14', 'winter18') AS is_marked
FROM coverage_by_hour_season
