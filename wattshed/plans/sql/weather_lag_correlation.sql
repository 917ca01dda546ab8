-- uses: weather_and_output
SELECT a.area_id, a.source, lag_hours, count(a.x + b.y) AS n_pairs,
       nullif(corr(a.x, b.y), 'NaN') AS correlation
FROM (SELECT *, unnest(range(-6, 7))::INTEGER AS lag_hours FROM weather_and_output) a
LEFT JOIN weather_and_output b
  ON b.area_id = a.area_id AND b.source = a.source
 AND epoch(b.datetime_utc) = epoch(a.datetime_utc) + 3600 * lag_hours
GROUP BY ALL
