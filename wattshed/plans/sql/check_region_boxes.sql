SELECT box_id, b.area_id, region, count(latitude) AS n_cells, count(latitude) = 0 AS is_empty,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude,
       sum(cos(radians(latitude))) AS weight_sum
FROM region_boxes b
LEFT JOIN (SELECT DISTINCT area_id, latitude, longitude FROM weather_cells) c
  ON c.area_id = b.area_id AND latitude BETWEEN south AND north AND longitude BETWEEN west AND east
WHERE b.area_id IN (SELECT area_id FROM weather_cells)
GROUP BY ALL
