-- uses: resample_hourly
SELECT * FROM resample_hourly
