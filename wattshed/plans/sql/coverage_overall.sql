-- uses: coverage_view
SELECT area_id, count(*) AS n_qh, count(coverage_ratio) AS n_coverage,
       avg(coverage_ratio) AS mean_coverage,
       median(coverage_ratio) AS median_coverage,
       quantile_cont(coverage_ratio, 0.1) AS p10_coverage,
       quantile_cont(coverage_ratio, 0.9) AS p90_coverage,
       min(coverage_ratio) AS min_coverage, max(coverage_ratio) AS max_coverage,
       count(*) FILTER (coverage_ratio > 0.5) / nullif(n_coverage, 0) AS share_above_mid,
       count(*) FILTER (coverage_ratio > 1) / nullif(n_coverage, 0) AS share_above_high
FROM coverage_view
GROUP BY area_id
