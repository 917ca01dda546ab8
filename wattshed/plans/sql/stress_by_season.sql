-- uses: covered_rows, percent_ranks_in_area_season
SELECT area_id, season,
       count(*) FILTER (load_pct >= 0.9 AND renewable_pct <= 0.1) / count(*) AS share_stress,
       avg(coverage_ratio) FILTER (load_pct >= 0.9 AND renewable_pct <= 0.1) AS mean_coverage_stress
FROM covered_rows JOIN percent_ranks_in_area_season USING (area_id, datetime_utc, season)
GROUP BY ALL
