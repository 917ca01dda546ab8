-- uses: coverage_overall, coverage_by_season, coverage_by_hour_season, coverage_daily_ma7
-- uses: summer_peaks, solar_load_corr_by_season, summer_daily_peak_coincidence
-- uses: summer_hour_band, weather_sensitivity, complementarity_overall, stress_overall
-- uses: stress_by_season
SELECT area_id, mean_coverage, median_coverage, p10_coverage, p90_coverage, max_coverage,
       share_above_mid, share_above_high,
       (SELECT mean_coverage FROM coverage_by_season r
        WHERE r.area_id = o.area_id AND season = 'summer') AS coverage_summer,
       (SELECT mean_coverage FROM coverage_by_season r
        WHERE r.area_id = o.area_id AND season = 'winter') AS coverage_winter,
       (SELECT mean_coverage FROM coverage_by_hour_season r
        WHERE r.area_id = o.area_id AND season = 'summer' AND hour = 14) AS coverage_summer_hour_14,
       (SELECT mean_coverage FROM coverage_by_hour_season r
        WHERE r.area_id = o.area_id AND season = 'winter' AND hour = 18) AS coverage_winter_hour_18,
       (SELECT min(coverage_ma7) FROM coverage_daily_ma7 r
        WHERE r.area_id = o.area_id) AS ma7_min,
       (SELECT max(coverage_ma7) FROM coverage_daily_ma7 r
        WHERE r.area_id = o.area_id) AS ma7_max,
       solar_mw_peak AS solar_mw_summer_peak,
       solar_mw_offpeak AS solar_mw_summer_offpeak,
       solar_load_share_peak AS solar_load_share_summer_peak,
       coverage_peak AS coverage_summer_peak,
       coverage_offpeak AS coverage_summer_offpeak,
       (SELECT corr_solar_load FROM solar_load_corr_by_season r
        WHERE r.area_id = o.area_id AND season = 'summer') AS corr_solar_load_summer,
       (SELECT corr_solar_load FROM solar_load_corr_by_season r
        WHERE r.area_id = o.area_id AND season = 'winter') AS corr_solar_load_winter,
       share_same_hour AS summer_share_same_hour,
       mean_hour_max_load AS summer_mean_hour_max_load,
       mean_hour_max_solar AS summer_mean_hour_max_solar,
       median_abs_hour_gap AS summer_median_hour_gap,
       (SELECT mean_coverage FROM summer_hour_band r
        WHERE r.area_id = o.area_id AND hour_band = 'midday') AS coverage_summer_midday,
       (SELECT mean_coverage FROM summer_hour_band r
        WHERE r.area_id = o.area_id AND hour_band = 'evening') AS coverage_summer_evening,
       corr_solar_ssrd, corr_solar_ssrd_day, corr_wind_speed, corr_solar_wind,
       share_stress, mean_coverage_stress AS coverage_stress,
       (SELECT share_stress FROM stress_by_season r
        WHERE r.area_id = o.area_id AND season = 'summer') AS share_stress_summer,
       (SELECT share_stress FROM stress_by_season r
        WHERE r.area_id = o.area_id AND season = 'winter') AS share_stress_winter
FROM coverage_overall o
LEFT JOIN summer_peaks USING (area_id)
LEFT JOIN summer_daily_peak_coincidence USING (area_id)
LEFT JOIN weather_sensitivity USING (area_id)
LEFT JOIN complementarity_overall USING (area_id)
LEFT JOIN stress_overall USING (area_id)
