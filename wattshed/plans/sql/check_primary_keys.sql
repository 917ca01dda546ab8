-- uses: readings
SELECT table_name, area_id, sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (NOT is_whole), 0)::BIGINT AS n_null_key,
       count(*) FILTER (is_whole) AS n_keys,
       count(*) FILTER (is_whole AND n > 1) AS n_duplicate_keys,
       count(*) FILTER (is_whole AND n_ids > 1) AS n_restated_keys,
       n_null_key + n_duplicate_keys = 0 AS is_valid
FROM (SELECT kind || '_readings' AS table_name, area_id,
             datetime_utc IS NOT NULL AND (kind = 'load' OR region IS NOT NULL) AS is_whole,
             count(*) AS n, count(DISTINCT reading_id) AS n_ids
      FROM readings
      GROUP BY kind, area_id, datetime_utc, region, gridconnectiontype
      UNION ALL
      SELECT 'weather_cells', area_id, true, count(*), count(DISTINCT reading_id)
      FROM weather_cells
      GROUP BY area_id, valid_time, latitude, longitude)
GROUP BY table_name, area_id
