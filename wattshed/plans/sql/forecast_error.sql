-- uses: all_series
SELECT area_id, region, source,
       ['winter', 'spring', 'summer', 'autumn'][month(datetime_local) % 12 // 3 + 1] AS season,
       count(*) AS n_qh, avg(miss) AS bias_mw, avg(abs(miss)) AS mae_mw,
       sqrt(avg(miss * miss)) AS rmse_mw,
       avg(abs(miss)) / nullif(avg(abs(measured_mw)), 0) AS relative_mae
FROM (SELECT *, dayahead_mw - measured_mw AS miss,
             timezone('Europe/Brussels', datetime_utc) AS datetime_local
      FROM all_series)
WHERE miss IS NOT NULL
GROUP BY ALL
