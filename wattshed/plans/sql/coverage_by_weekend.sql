-- uses: coverage_view
SELECT area_id, is_weekend,
       avg(coverage_ratio) AS mean_coverage, median(coverage_ratio) AS median_coverage
FROM coverage_view
GROUP BY ALL
