-- uses: coverage_view
SELECT area_id, year(date_local)::INTEGER AS year, month(date_local)::INTEGER AS month,
       count(*) AS n_qh, count(coverage_ratio) AS n_coverage,
       count(*) FILTER (coverage_ratio > 0.5) AS n_above_mid,
       count(*) FILTER (coverage_ratio > 1) AS n_above_high,
       max(coverage_ratio) AS max_coverage
FROM coverage_view
GROUP BY ALL
