-- uses: prepare_grid
SELECT *
FROM prepare_grid
WHERE timezone('UTC', valid_time)::DATE BETWEEN DATE '2023-09-01' AND DATE '2026-08-31'
