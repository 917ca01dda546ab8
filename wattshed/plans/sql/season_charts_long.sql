-- uses: weather_corr_long, mix_long
SELECT * FROM weather_corr_long
UNION ALL
SELECT * FROM mix_long
