-- uses: coverage_by_season, summer_hour_band
SELECT area_id, axis, category, upper(category[1]) || category[2:] AS label, category_order,
       mean_coverage
FROM (SELECT area_id, 'hour_band' AS axis, hour_band AS category, mean_coverage,
             band_order AS category_order
      FROM summer_hour_band
      UNION ALL
      SELECT area_id, 'season', season, mean_coverage,
             list_position(['winter', 'spring', 'summer', 'autumn'], season)
      FROM coverage_by_season)
