-- uses: weather_hourly
SELECT *, if(max(mean_mw) OVER area > 0, mean_mw / max(mean_mw) OVER area, NULL) AS share_of_best
FROM (SELECT area_id, floor(round(wind_speed_ms, 6))::BIGINT AS speed_bin, count(*) AS n_hours,
             avg(wind_mw) AS mean_mw,
             quantile_cont(wind_mw, 0.1) AS p10_mw, quantile_cont(wind_mw, 0.9) AS p90_mw
      FROM weather_hourly
      WHERE wind_mw + wind_speed_ms IS NOT NULL
      GROUP BY ALL)
WINDOW area AS (PARTITION BY area_id)
