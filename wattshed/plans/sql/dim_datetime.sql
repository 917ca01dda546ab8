-- uses: observed_instants
SELECT datetime_utc,
       timezone('Europe/Brussels', datetime_utc) AS datetime_local,
       datetime_local::DATE AS date_local,
       year(datetime_local)::INTEGER AS year,
       month(datetime_local)::INTEGER AS month,
       day(datetime_local)::INTEGER AS day,
       hour(datetime_local)::INTEGER AS hour,
       minute(datetime_local)::INTEGER AS minute,
       (isodow(datetime_local) - 1)::INTEGER AS weekday,
       isodow(datetime_local) >= 6 AS is_weekend,
       ['winter', 'spring', 'summer', 'autumn'][month(datetime_local) % 12 // 3 + 1] AS season
FROM observed_instants
