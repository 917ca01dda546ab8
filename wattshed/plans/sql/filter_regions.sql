-- uses: filter_period
SELECT filter_period.*
FROM filter_period JOIN areas USING (area_id)
WHERE CASE kind WHEN 'solar' THEN len(solar_regions) = 0 OR list_contains(solar_regions, region)
                WHEN 'wind' THEN len(wind_regions) = 0 OR list_contains(wind_regions, region)
                ELSE true END
