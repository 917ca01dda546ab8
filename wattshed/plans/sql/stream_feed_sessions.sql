-- uses: readings
WITH marked AS (
    SELECT *, if(epoch(datetime_utc) - lag(epoch(datetime_utc)) OVER w <= 3600, 0, 1) AS starts_run
    FROM (SELECT DISTINCT kind, area_id, datetime_utc
          FROM readings
          WHERE datetime_utc IS NOT NULL AND measured_mw IS NOT NULL)
    WINDOW w AS (PARTITION BY kind, area_id ORDER BY datetime_utc)
)
SELECT kind, area_id, min(datetime_utc) AS first_utc, max(datetime_utc) AS last_utc,
       count(*) AS n_instants
FROM (SELECT *, sum(starts_run) OVER (PARTITION BY kind, area_id ORDER BY datetime_utc) AS run
      FROM marked)
GROUP BY kind, area_id, run
