-- uses: merge_grid_variables, ingest_weather_months
SELECT merge_grid_variables.*
FROM merge_grid_variables JOIN ingest_weather_months USING (archive_id)
WHERE is_current AND n_variables = 3
  AND date_trunc('month', timezone('UTC', valid_time)) = date_trunc('month', month_start)
