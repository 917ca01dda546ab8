-- uses: coverage_overall, coverage_by_season, coverage_by_hour_season, coverage_daily_ma7
-- uses: summer_peaks, summer_hour_band, solar_load_corr_by_season, weather_sensitivity
-- uses: weather_sensitivity_by_season, complementarity_overall, complementarity_by_season
-- uses: stress_overall, stress_by_season, stress_by_hour, coverage_by_weekend
-- uses: summer_daily_peak_coincidence, complementarity_regional
SELECT 'coverage_overall' AS report, count(*) AS n_rows FROM coverage_overall
UNION ALL SELECT 'coverage_by_season', count(*) FROM coverage_by_season
UNION ALL SELECT 'coverage_by_hour_season', count(*) FROM coverage_by_hour_season
UNION ALL SELECT 'coverage_daily_ma7', count(*) FROM coverage_daily_ma7
UNION ALL SELECT 'summer_peaks', count(*) FROM summer_peaks
UNION ALL SELECT 'summer_hour_band', count(*) FROM summer_hour_band
UNION ALL SELECT 'solar_load_corr_by_season', count(*) FROM solar_load_corr_by_season
UNION ALL SELECT 'weather_sensitivity', count(*) FROM weather_sensitivity
UNION ALL SELECT 'weather_sensitivity_by_season', count(*) FROM weather_sensitivity_by_season
UNION ALL SELECT 'complementarity_overall', count(*) FROM complementarity_overall
UNION ALL SELECT 'complementarity_by_season', count(*) FROM complementarity_by_season
UNION ALL SELECT 'stress_overall', count(*) FROM stress_overall
UNION ALL SELECT 'stress_by_season', count(*) FROM stress_by_season
UNION ALL SELECT 'stress_by_hour', count(*) FROM stress_by_hour
UNION ALL SELECT 'coverage_by_weekend', count(*) FROM coverage_by_weekend
UNION ALL SELECT 'summer_daily_peak_coincidence', count(*) FROM summer_daily_peak_coincidence
UNION ALL SELECT 'complementarity_regional', count(*) FROM complementarity_regional
