-- uses: stress_flags
SELECT area_id, hour, count(*) FILTER (is_stress) AS n_stress,
       avg(coverage_ratio) FILTER (is_stress) AS mean_coverage_stress,
       hour BETWEEN 16 AND 19 AS is_evening
FROM stress_flags
GROUP BY ALL
