-- uses: daily_peak_hours
SELECT area_id, count(*) AS n_days, count(*) FILTER (gap = 0) / count(*) AS share_same_hour,
       avg(gap) AS mean_abs_hour_gap, median(gap) AS median_abs_hour_gap,
       avg(hour_max_load) AS mean_hour_max_load, avg(hour_max_solar) AS mean_hour_max_solar
FROM (SELECT *, abs(hour_max_load - hour_max_solar) AS gap FROM daily_peak_hours)
GROUP BY ALL
