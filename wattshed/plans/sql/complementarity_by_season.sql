-- uses: coverage_view
SELECT area_id, season,
       nullif(corr(solar_mw, wind_mw), 'NaN') AS corr_solar_wind,
       avg(solar_mw / renewable_mw) FILTER (round(renewable_mw, 6) <> 0) AS solar_share_of_renewable,
       avg(wind_mw / renewable_mw) FILTER (round(renewable_mw, 6) <> 0) AS wind_share_of_renewable
FROM coverage_view
WHERE renewable_mw IS NOT NULL
GROUP BY ALL
