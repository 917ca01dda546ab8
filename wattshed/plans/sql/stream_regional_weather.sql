-- uses: regional_weather
SELECT * FROM regional_weather
