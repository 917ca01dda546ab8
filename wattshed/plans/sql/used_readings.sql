-- uses: readings
SELECT readings.*, coverage_region
FROM readings JOIN areas USING (area_id)
WHERE datetime_utc >= TIMESTAMPTZ '2023-08-31 22:00:00Z'
  AND datetime_utc < TIMESTAMPTZ '2026-08-31 22:00:00Z'
  AND CASE kind WHEN 'load' THEN true
                WHEN 'solar' THEN region IS NOT NULL
                ELSE region <> coverage_region END
QUALIFY row_number() OVER (PARTITION BY kind, area_id, datetime_utc, region, gridconnectiontype
                           ORDER BY fetched_at DESC, reading_id DESC) = 1
