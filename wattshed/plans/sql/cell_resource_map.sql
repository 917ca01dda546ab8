-- uses: filter_utc_days
SELECT area_id, latitude, longitude,
       ['winter', 'spring', 'summer', 'autumn'][month(datetime_local) % 12 // 3 + 1] AS season,
       count(*) AS n_hours, avg(ssrd / 3600) AS mean_ssrd_w_m2, avg(wind_speed) AS mean_speed_ms,
       quantile_cont(wind_speed, 0.9) AS p90_speed_ms,
       count(*) FILTER (ssrd <= 36000 AND wind_speed < 2) / nullif(count(ssrd + wind_speed), 0)
           AS share_dark_calm
FROM (SELECT *, timezone('Europe/Brussels', valid_time) AS datetime_local FROM filter_utc_days)
GROUP BY ALL
