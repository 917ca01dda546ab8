-- uses: covered_rows
SELECT area_id, datetime_utc, season,
       percent_rank() OVER (ORDER BY load_mw) AS load_pct,
       percent_rank() OVER (ORDER BY round(renewable_mw, 6))
           AS renewable_pct,
       percent_rank() OVER (PARTITION BY season ORDER BY load_mw) AS season_load_pct,
       percent_rank() OVER (PARTITION BY season ORDER BY round(renewable_mw, 6))
           AS season_renewable_pct
FROM covered_rows
