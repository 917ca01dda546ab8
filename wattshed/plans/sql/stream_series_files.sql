-- uses: csv_lines, scan_series_csv
SELECT file_id, area_id, kind,
       CASE WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN has_datetime THEN 'ok'
            ELSE 'no_datetime' END AS status,
       coalesce(n_lines, 0) AS n_accepted,
       if(status = 'ok', n_filled - n_accepted, 0) AS n_rejected,
       first_utc, last_utc
FROM (SELECT DISTINCT * FROM series_files)
LEFT JOIN (SELECT file_id,
                  bool_or(line_no = 1 AND list_contains(fields, 'datetime')) AS has_datetime,
                  count(*) FILTER (line_no > 1 AND line <> '') AS n_filled
           FROM csv_lines
           GROUP BY ALL) USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS n_lines,
                  min(datetime_utc) AS first_utc, max(datetime_utc) AS last_utc
           FROM scan_series_csv
           GROUP BY ALL) USING (file_id)
