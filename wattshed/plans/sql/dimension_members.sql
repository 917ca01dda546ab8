-- uses: dim_region
SELECT 'region' AS dimension, area_id, region AS member FROM dim_region
UNION ALL
SELECT 'source', NULL, unnest(['solar', 'wind'])
