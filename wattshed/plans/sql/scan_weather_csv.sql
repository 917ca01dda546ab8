-- uses: regional_weather
SELECT * EXCLUDE (n_cells) FROM regional_weather
