-- uses: coverage_daily
SELECT *,
       avg(coverage) OVER (PARTITION BY area_id ORDER BY date_local ROWS 6 PRECEDING) AS coverage_ma7
FROM coverage_daily
