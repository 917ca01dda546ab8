-- uses: clean_load, fact_generation, clean_weather
SELECT 'fact_generation' AS table_name, area_id, datetime_utc, region, source, measured_mw AS control
FROM fact_generation
UNION ALL
SELECT 'fact_load', area_id, datetime_utc, region, 'load', load_mw FROM clean_load
UNION ALL
SELECT 'fact_weather', area_id, datetime_utc, region, 'weather', ssrd_w_m2 FROM clean_weather
