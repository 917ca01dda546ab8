-- uses: all_series
WITH marked AS (
    SELECT *, round(measured_mw, 6) AS stuck_mw,
           if(epoch(datetime_utc) - lag(epoch(datetime_utc)) OVER w = 900
              AND stuck_mw = lag(stuck_mw) OVER w, 0, 1) AS starts_run
    FROM all_series
    WINDOW w AS (PARTITION BY area_id, region, source ORDER BY datetime_utc)
)
SELECT area_id, region, source, min(datetime_utc) AS first_utc, max(datetime_utc) AS last_utc,
       count(*) AS n_qh, stuck_mw
FROM (SELECT *, sum(starts_run) OVER (PARTITION BY area_id, region, source ORDER BY datetime_utc) AS run
      FROM marked)
GROUP BY area_id, region, source, run, stuck_mw
HAVING count(*) >= 8 AND stuck_mw > 0
