-- uses: coverage_view
SELECT area_id, date_local, count(coverage_ratio) AS n_coverage,
       avg(coverage_ratio) AS mean_coverage, max(load_mw - renewable_mw) AS peak_residual_mw
FROM coverage_view
WHERE month(date_local) IN (12, 1, 2) AND hour IN (16, 17, 18, 19)
GROUP BY ALL
