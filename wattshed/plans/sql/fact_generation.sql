-- uses: clean_solar, clean_wind
SELECT * FROM clean_solar
UNION ALL
SELECT * FROM clean_wind
