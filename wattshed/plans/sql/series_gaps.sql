-- uses: all_series
SELECT area_id, region, source,
       lag(datetime_utc) OVER w AS last_seen,
       datetime_utc AS next_seen,
       (ceil((epoch(next_seen) - epoch(last_seen)) / 900) - 1)::BIGINT AS n_missing,
       place - lag(place) OVER w - 1 AS n_null_rows
FROM (SELECT *, row_number() OVER (PARTITION BY area_id, region, source ORDER BY datetime_utc) AS place
      FROM all_series)
WHERE measured_mw IS NOT NULL
WINDOW w AS (PARTITION BY area_id, region, source ORDER BY datetime_utc)
QUALIFY n_missing > 0
