-- uses: filter_regions
SELECT * FROM filter_regions
