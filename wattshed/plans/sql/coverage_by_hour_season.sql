-- uses: coverage_view
SELECT area_id, season, hour, avg(coverage_ratio) AS mean_coverage,
       avg(load_mw) AS mean_load_mw, avg(solar_mw) AS mean_solar_mw, avg(wind_mw) AS mean_wind_mw
FROM coverage_view
GROUP BY ALL
