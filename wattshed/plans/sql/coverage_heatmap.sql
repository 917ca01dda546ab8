-- uses: covered_rows
SELECT area_id, season,
       list_position(['winter', 'spring', 'summer', 'autumn'], season) AS season_order,
       100 * avg(coverage_ratio) FILTER (hour = 0) AS h00,
       100 * avg(coverage_ratio) FILTER (hour = 1) AS h01,
       100 * avg(coverage_ratio) FILTER (hour = 2) AS h02,
       100 * avg(coverage_ratio) FILTER (hour = 3) AS h03,
       100 * avg(coverage_ratio) FILTER (hour = 4) AS h04,
       100 * avg(coverage_ratio) FILTER (hour = 5) AS h05,
       100 * avg(coverage_ratio) FILTER (hour = 6) AS h06,
       100 * avg(coverage_ratio) FILTER (hour = 7) AS h07,
       100 * avg(coverage_ratio) FILTER (hour = 8) AS h08,
       100 * avg(coverage_ratio) FILTER (hour = 9) AS h09,
       100 * avg(coverage_ratio) FILTER (hour = 10) AS h10,
       100 * avg(coverage_ratio) FILTER (hour = 11) AS h11,
       100 * avg(coverage_ratio) FILTER (hour = 12) AS h12,
       100 * avg(coverage_ratio) FILTER (hour = 13) AS h13,
       100 * avg(coverage_ratio) FILTER (hour = 14) AS h14,
       100 * avg(coverage_ratio) FILTER (hour = 15) AS h15,
       100 * avg(coverage_ratio) FILTER (hour = 16) AS h16,
       100 * avg(coverage_ratio) FILTER (hour = 17) AS h17,
       100 * avg(coverage_ratio) FILTER (hour = 18) AS h18,
       100 * avg(coverage_ratio) FILTER (hour = 19) AS h19,
       100 * avg(coverage_ratio) FILTER (hour = 20) AS h20,
       100 * avg(coverage_ratio) FILTER (hour = 21) AS h21,
       100 * avg(coverage_ratio) FILTER (hour = 22) AS h22,
       100 * avg(coverage_ratio) FILTER (hour = 23) AS h23
FROM covered_rows
GROUP BY ALL
