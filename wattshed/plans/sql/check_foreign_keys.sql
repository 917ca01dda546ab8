-- uses: readings, fact_rows
WITH early AS (
    SELECT area_id, datetime_utc,
           unnest(CASE WHEN kind = 'load' THEN [coverage_region]
                       WHEN kind = 'solar' AND region IS NOT NULL THEN [region]
                       WHEN kind = 'wind' AND region <> coverage_region THEN [region, coverage_region]
                  END) AS region
    FROM readings JOIN areas USING (area_id)
    WHERE fetched_at < TIMESTAMPTZ '2026-02-01 00:00:00Z'
      AND datetime_utc >= TIMESTAMPTZ '2023-08-31 22:00:00Z'
    UNION
    SELECT area_id, valid_time, region
    FROM weather_cells JOIN region_boxes USING (area_id)
    WHERE fetched_at < TIMESTAMPTZ '2026-02-01 00:00:00Z'
      AND valid_time >= TIMESTAMPTZ '2023-09-01 00:00:00Z'
      AND latitude BETWEEN south AND north AND longitude BETWEEN west AND east
), known AS (
    SELECT unnest([epoch_us(datetime_utc)::VARCHAR, area_id || '/' || region]) AS key
    FROM early
    WHERE datetime_utc < TIMESTAMPTZ '2026-08-31 22:00:00Z'
    UNION
    SELECT unnest(['solar', 'wind'])
), used AS (
    SELECT table_name AS fact_name,
           unnest(['datetime_utc', 'region', 'source']) AS key_column,
           unnest([epoch_us(datetime_utc)::VARCHAR, area_id || '/' || region, source]) AS key
    FROM fact_rows
)
SELECT fact_name, key_column, count(used.key) AS n_rows,
       count(used.key) FILTER (known.key IS NULL) AS n_orphans,
       count(DISTINCT used.key) FILTER (known.key IS NULL) AS n_missing_keys
FROM (VALUES ('fact_load', 'datetime_utc'), ('fact_load', 'region'),
             ('fact_weather', 'datetime_utc'), ('fact_weather', 'region'),
             ('fact_generation', 'datetime_utc'), ('fact_generation', 'region'),
             ('fact_generation', 'source')) constraints(fact_name, key_column)
LEFT JOIN used USING (fact_name, key_column)
LEFT JOIN known ON known.key = used.key
GROUP BY ALL
