-- uses: covered_rows
SELECT area_id, date_local, avg(coverage_ratio) AS coverage
FROM covered_rows
GROUP BY ALL
