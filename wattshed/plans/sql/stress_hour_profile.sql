-- uses: stress_by_hour
SELECT area_id, hour, is_evening, n_stress,
       n_stress / nullif(sum(n_stress) OVER (PARTITION BY area_id), 0) AS share_of_stress
FROM stress_by_hour
