-- uses: coverage_by_hour_season, stress_by_hour, summer_peaks, stress_overall
-- uses: complementarity_overall
SELECT area_id, winter_evening_coverage, summer_midday_coverage,
       coalesce(evening_stress / nullif(n_stress, 0), 0) AS share_stress_in_evening,
       solar_mw_peak / nullif(solar_mw_offpeak, 0) AS solar_peak_ratio,
       share_stress, mean_coverage_stress AS coverage_stress, corr_solar_wind
FROM (SELECT area_id,
             avg(mean_coverage) FILTER (season = 'winter' AND hour BETWEEN 16 AND 19)
                 AS winter_evening_coverage,
             avg(mean_coverage) FILTER (season = 'summer' AND hour = 14) AS summer_midday_coverage
      FROM coverage_by_hour_season
      GROUP BY ALL)
LEFT JOIN (SELECT area_id, sum(n_stress) AS evening_stress
           FROM stress_by_hour
           WHERE is_evening
           GROUP BY ALL) USING (area_id)
LEFT JOIN summer_peaks USING (area_id)
LEFT JOIN stress_overall USING (area_id)
LEFT JOIN complementarity_overall USING (area_id)
