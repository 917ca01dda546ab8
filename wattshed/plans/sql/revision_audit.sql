-- uses: readings
SELECT kind, area_id, count(*) AS n_measurements,
       count(*) FILTER (n_versions > 1) AS n_revised,
       count(*) FILTER (history[1] IS NOT NULL AND history[-1] IS NULL) AS n_withdrawn,
       count(*) FILTER (delay > 48 * 3600) AS n_late,
       avg(abs(history[-1] - history[1])) FILTER (n_versions > 1) AS mean_abs_change,
       max(abs(history[-1] - history[1])) FILTER (n_versions > 1) AS max_abs_change
FROM (SELECT kind, area_id, count(DISTINCT reading_id) AS n_versions,
             list(measured_mw ORDER BY fetched_at, reading_id) AS history,
             epoch(min(fetched_at)) - epoch(datetime_utc) AS delay
      FROM readings
      WHERE datetime_utc IS NOT NULL AND (kind = 'load' OR region IS NOT NULL)
      GROUP BY kind, area_id, datetime_utc, region, gridconnectiontype)
GROUP BY ALL
