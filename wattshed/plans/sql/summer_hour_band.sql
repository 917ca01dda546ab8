-- uses: coverage_view
SELECT area_id, ['midday', 'evening', 'other'][band_order] AS hour_band, band_order,
       avg(load_mw) AS mean_load_mw, avg(solar_mw) AS mean_solar_mw, avg(wind_mw) AS mean_wind_mw,
       avg(coverage_ratio) AS mean_coverage
FROM (SELECT *, if(hour BETWEEN 11 AND 15, 1, if(hour BETWEEN 17 AND 20, 2, 3)) AS band_order
      FROM coverage_view)
WHERE season = 'summer'
GROUP BY ALL
