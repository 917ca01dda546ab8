-- uses: weather_and_output
SELECT area_id, source,
       least(42, 1 + floor(round(coalesce(x_place, 0), 9)))::INTEGER AS x_bin,
       least(42, 1 + floor(round(coalesce(y_place, 0), 9)))::INTEGER AS y_bin,
       count(*) AS n_hours
FROM (SELECT area_id, source,
             42 * (x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0) AS x_place,
             42 * (y - min(y) OVER w) / nullif(max(y) OVER w - min(y) OVER w, 0) AS y_place
      FROM weather_and_output
      WHERE x + y IS NOT NULL
      WINDOW w AS (PARTITION BY area_id, source))
GROUP BY ALL
