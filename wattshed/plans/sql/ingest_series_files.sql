WITH judged AS (
    SELECT *,
           CASE WHEN NOT forced AND bool_or(body <> '') OVER earlier THEN 'skipped'
                WHEN body <> '' THEN 'landed'
                ELSE 'failed' END AS status
    FROM (SELECT DISTINCT * FROM series_files)
    WINDOW earlier AS (PARTITION BY area_id, kind, file_name ORDER BY fetched_at, file_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT file_id, area_id, kind, file_name, status,
       if(status = 'landed', strlen(body), 0) AS bytes_written,
       status = 'landed' AND row_number() OVER latest_first = 1 AS is_current
FROM judged
WINDOW latest_first AS (PARTITION BY area_id, kind, file_name, status
                        ORDER BY fetched_at DESC, file_id DESC)
