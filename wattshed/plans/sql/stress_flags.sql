-- uses: covered_rows, percent_ranks_in_area
SELECT covered_rows.*, load_pct >= 0.9 AND renewable_pct <= 0.1 AS is_stress
FROM covered_rows JOIN percent_ranks_in_area USING (area_id, datetime_utc)
