-- uses: ingest_series_files, ingest_weather_months
SELECT table_name, area_id, status, count(*) AS n_downloads, count(*) FILTER (is_current) AS n_current
FROM (SELECT 'series_files' AS table_name, * FROM ingest_series_files
      UNION ALL BY NAME
      SELECT 'grid_archives' AS table_name, * FROM ingest_weather_months)
GROUP BY ALL
