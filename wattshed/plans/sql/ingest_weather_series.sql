-- uses: scan_grid
SELECT area_id, region, valid_time AS datetime_utc,
       sum(c.ssrd * weight) / sum(weight) FILTER (c.ssrd IS NOT NULL) AS ssrd,
       sum(c.u10 * weight) / sum(weight) FILTER (c.u10 IS NOT NULL) AS u10,
       sum(c.v10 * weight) / sum(weight) FILTER (c.v10 IS NOT NULL) AS v10,
       sum(c.wind_speed * weight) / sum(weight) FILTER (c.wind_speed IS NOT NULL) AS wind_speed
FROM (SELECT DISTINCT scan_grid.*, region, cos(radians(latitude)) AS weight
      FROM scan_grid JOIN region_boxes USING (area_id)
      WHERE latitude BETWEEN south AND north AND longitude BETWEEN west AND east) c
GROUP BY ALL
