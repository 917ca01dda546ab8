-- uses: fact_rows
SELECT area_id, region,
       bool_or(source = 'load') AS has_load,
       bool_or(source = 'solar') AS has_solar,
       bool_or(source = 'wind') AS has_wind,
       bool_or(source = 'weather') AS has_weather
FROM fact_rows
GROUP BY ALL
