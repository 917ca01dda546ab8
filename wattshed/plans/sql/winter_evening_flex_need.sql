-- uses: covered_rows
SELECT area_id, (year(date_local) + if(month(date_local) = 12, 1, 0))::INTEGER AS winter_year,
       count(*) AS n_evenings, avg(mwh) AS mean_mwh, quantile_cont(mwh, 0.9) AS p90_mwh,
       max(mwh) AS max_mwh, max(mw) AS max_mw
FROM (SELECT area_id, date_local,
             sum(greatest(load_mw / 2 - renewable_mw, 0)) / 4 AS mwh,
             max(greatest(load_mw / 2 - renewable_mw, 0)) AS mw
      FROM covered_rows
      WHERE season = 'winter' AND hour BETWEEN 16 AND 19
      GROUP BY ALL)
GROUP BY ALL
