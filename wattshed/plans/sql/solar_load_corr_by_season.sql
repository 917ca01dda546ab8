-- uses: coverage_view
SELECT area_id, season,
       nullif(corr(solar_mw, load_mw), 'NaN') AS corr_solar_load,
       nullif(corr(wind_mw, load_mw), 'NaN') AS corr_wind_load
FROM coverage_view
WHERE load_mw + renewable_mw IS NOT NULL
GROUP BY ALL
