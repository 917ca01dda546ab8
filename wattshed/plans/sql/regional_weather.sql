-- uses: spatial_mean
SELECT *
FROM spatial_mean
WHERE timezone('UTC', datetime_utc)::DATE BETWEEN DATE '2023-09-01' AND DATE '2026-08-31'
