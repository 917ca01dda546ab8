-- uses: stress_flags
SELECT area_id, count(*) AS n_qh, count(*) FILTER (is_stress) AS n_stress,
       n_stress / n_qh AS share_stress,
       avg(coverage_ratio) FILTER (is_stress) AS mean_coverage_stress,
       avg(hour) FILTER (is_stress) AS mean_hour_stress
FROM stress_flags
GROUP BY area_id
