SELECT DISTINCT area_id, latitude, longitude, region
FROM weather_cells JOIN region_boxes USING (area_id)
WHERE latitude BETWEEN south AND north AND longitude BETWEEN west AND east
