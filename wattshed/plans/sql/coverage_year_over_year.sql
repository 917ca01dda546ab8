-- uses: covered_rows
WITH months AS (
    SELECT area_id, year(date_local)::INTEGER AS year, month(date_local)::INTEGER AS month,
           count(*) AS n_qh, avg(coverage_ratio) AS mean_coverage,
           avg(renewable_mw) AS mean_renewable_mw
    FROM covered_rows
    GROUP BY ALL
)
SELECT m.*, p.mean_coverage AS prior_coverage,
       m.mean_coverage - p.mean_coverage AS coverage_change,
       m.mean_renewable_mw / nullif(p.mean_renewable_mw, 0) AS renewable_ratio
FROM months m
LEFT JOIN months p ON p.area_id = m.area_id AND p.month = m.month AND p.year = m.year - 1
