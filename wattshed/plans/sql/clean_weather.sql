-- uses: regional_weather
SELECT area_id, datetime_utc, region, ssrd AS ssrd_j_m2, ssrd / 3600 AS ssrd_w_m2,
       u10 AS u10_ms, v10 AS v10_ms, wind_speed AS wind_speed_ms
FROM regional_weather
WHERE datetime_utc >= TIMESTAMPTZ '2023-08-31 22:00:00Z'
  AND datetime_utc < TIMESTAMPTZ '2026-08-31 22:00:00Z'
