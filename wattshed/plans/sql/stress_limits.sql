-- uses: covered_rows
SELECT area_id, quantile_cont(load_mw, 0.9) AS load_limit_mw,
       quantile_cont(renewable_mw, 0.1) AS renewable_limit_mw
FROM covered_rows
WHERE datetime_utc < TIMESTAMPTZ '2025-08-31 22:00:00Z'
GROUP BY ALL
