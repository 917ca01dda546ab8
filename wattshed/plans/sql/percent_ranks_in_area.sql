-- uses: covered_rows
SELECT area_id, datetime_utc, season,
       percent_rank() OVER (PARTITION BY area_id ORDER BY load_mw) AS load_pct,
       percent_rank() OVER (PARTITION BY area_id ORDER BY round(renewable_mw, 6))
           AS renewable_pct
FROM covered_rows
