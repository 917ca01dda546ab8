-- uses: readings
SELECT DISTINCT kind, reading_id, area_id, datetime_utc, region, measured_mw
FROM readings
WHERE datetime_utc >= TIMESTAMPTZ '2023-08-31 22:00:00Z'
  AND datetime_utc < TIMESTAMPTZ '2026-08-31 22:00:00Z'
