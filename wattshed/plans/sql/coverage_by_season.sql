-- uses: coverage_view
SELECT area_id, season, count(*) AS n_qh,
       avg(coverage_ratio) AS mean_coverage,
       median(coverage_ratio) AS median_coverage,
       quantile_cont(coverage_ratio, 0.1) AS p10_coverage,
       quantile_cont(coverage_ratio, 0.9) AS p90_coverage,
       avg(load_mw) AS mean_load_mw, avg(solar_mw) AS mean_solar_mw, avg(wind_mw) AS mean_wind_mw
FROM coverage_view
GROUP BY ALL
