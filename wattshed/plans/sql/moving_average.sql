-- uses: all_series
SELECT *, avg(mean_mw) OVER (PARTITION BY area_id, region, source ORDER BY date_local
                             ROWS 6 PRECEDING) AS mean_mw_ma7
FROM (SELECT area_id, region, source, timezone('Europe/Brussels', datetime_utc)::DATE AS date_local,
             avg(measured_mw) AS mean_mw
      FROM all_series
      WHERE measured_mw IS NOT NULL
      GROUP BY ALL)
