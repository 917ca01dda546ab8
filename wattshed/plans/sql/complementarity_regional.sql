-- uses: pair_sources
SELECT area_id, count(solar_mw + wind_mw) AS n_pairs,
       nullif(corr(solar_mw, wind_mw), 'NaN') AS corr_solar_wind
FROM pair_sources
GROUP BY ALL
