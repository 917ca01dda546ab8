-- uses: clean_load, fact_generation, clean_weather
SELECT table_name, date_trunc('month', timezone('UTC', datetime_utc))::DATE AS month_start,
       count(*) AS n_rows, count(*) AS n_sound
FROM (SELECT 'fact_load' AS table_name, datetime_utc FROM clean_load
      UNION ALL SELECT 'fact_generation', datetime_utc FROM fact_generation
      UNION ALL SELECT 'fact_weather', datetime_utc FROM clean_weather)
GROUP BY ALL
