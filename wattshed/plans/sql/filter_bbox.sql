-- uses: prepare_grid
SELECT DISTINCT prepare_grid.*, region
FROM prepare_grid JOIN region_boxes USING (area_id)
WHERE latitude BETWEEN south AND north AND longitude BETWEEN west AND east
