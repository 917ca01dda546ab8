-- uses: ingest_series_files, stream_series_files, csv_lines, scan_series_csv
-- uses: ingest_weather_months, merge_grid_variables
WITH current_files AS (
    SELECT file_id, s.area_id, s.status
    FROM stream_series_files s JOIN ingest_series_files USING (file_id)
    WHERE is_current
), complete_cells AS (
    SELECT DISTINCT c.area_id, latitude, longitude
    FROM merge_grid_variables c JOIN ingest_weather_months USING (archive_id)
    WHERE is_current AND n_variables = 3
)
SELECT 'failed_extract' AS fault, last(file_id ORDER BY fetched_at, file_id) AS subject_id,
       0 AS line_no, area_id
FROM ingest_series_files JOIN (SELECT DISTINCT file_id, fetched_at FROM series_files) USING (file_id)
GROUP BY area_id, kind, file_name
HAVING NOT bool_or(is_current)
UNION ALL
SELECT status, file_id, 0, area_id FROM current_files WHERE status = 'no_datetime'
UNION ALL
SELECT 'bad_line', file_id, line_no, area_id
FROM csv_lines ANTI JOIN scan_series_csv USING (file_id, line_no)
WHERE line_no > 1 AND line <> '' AND file_id IN (SELECT file_id FROM current_files WHERE status = 'ok')
UNION ALL
SELECT 'incomplete_month', last(archive_id ORDER BY fetched_at, archive_id), 0, area_id
FROM ingest_weather_months
JOIN (SELECT DISTINCT archive_id, fetched_at FROM grid_archives) USING (archive_id)
WHERE status <> 'outside'
GROUP BY area_id, month_start
HAVING NOT bool_or(is_current AND n_variables = 3)
UNION ALL
SELECT 'empty_box', box_id, 0, area_id
FROM region_boxes JOIN complete_cells USING (area_id)
GROUP BY box_id, area_id
HAVING NOT bool_or(latitude BETWEEN south AND north AND longitude BETWEEN west AND east)
