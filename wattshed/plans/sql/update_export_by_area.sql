-- uses: load_dashboard_data, readings
WITH changed AS (
    SELECT area_id
    FROM readings JOIN areas USING (area_id)
    WHERE fetched_at >= TIMESTAMPTZ '2026-08-01 00:00:00Z'
      AND datetime_utc >= TIMESTAMPTZ '2023-08-31 22:00:00Z'
      AND datetime_utc < TIMESTAMPTZ '2026-08-31 22:00:00Z'
      AND (kind = 'load' OR kind = 'solar' AND region IS NOT NULL OR region <> coverage_region)
    UNION
    SELECT area_id
    FROM weather_cells JOIN region_boxes USING (area_id)
    WHERE fetched_at >= TIMESTAMPTZ '2026-08-01 00:00:00Z'
      AND valid_time >= TIMESTAMPTZ '2023-09-01 00:00:00Z'
      AND valid_time < TIMESTAMPTZ '2026-09-01 00:00:00Z'
      AND latitude BETWEEN south AND north AND longitude BETWEEN west AND east
)
SELECT *, area_id IN (FROM changed) AS is_recomputed FROM load_dashboard_data
