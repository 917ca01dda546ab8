-- uses: regional_weather
SELECT area_id, region, count(*) AS n_hours,
       min(datetime_utc) AS first_utc, max(datetime_utc) AS last_utc
FROM regional_weather
GROUP BY ALL
