-- uses: readings, used_readings
SELECT kind, reading_id, area_id, raw_datetime,
       CASE WHEN coverage_region IS NULL THEN 'unknown_area'
            WHEN datetime_utc IS NULL THEN 'bad_datetime'
            WHEN datetime_utc < TIMESTAMPTZ '2023-08-31 22:00:00Z'
              OR datetime_utc >= TIMESTAMPTZ '2026-08-31 22:00:00Z' THEN 'outside_period'
            WHEN kind <> 'load' AND region IS NULL
              OR kind = 'wind' AND region = coverage_region THEN 'bad_region'
            ELSE 'superseded' END AS reason,
       count(*) AS n_copies
FROM readings
ANTI JOIN used_readings USING (kind, reading_id)
LEFT JOIN areas USING (area_id)
GROUP BY ALL
