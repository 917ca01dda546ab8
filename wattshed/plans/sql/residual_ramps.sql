-- uses: covered_rows
SELECT area_id, season, horizon_minutes,
       (row_number() OVER (PARTITION BY area_id, season, horizon_minutes
                           ORDER BY ramp_mw DESC, start_utc))::INTEGER AS place,
       start_utc, ramp_mw
FROM (SELECT a.area_id, a.season, horizon_minutes, a.datetime_utc AS start_utc,
             round(b.residual_mw - a.residual_mw, 6) AS ramp_mw
      FROM (SELECT *, unnest([15, 60, 180]) AS horizon_minutes FROM covered_rows) a
      JOIN covered_rows b
        ON b.area_id = a.area_id
       AND epoch(b.datetime_utc) = epoch(a.datetime_utc) + 60 * horizon_minutes)
WHERE ramp_mw > 0
QUALIFY place <= 10
