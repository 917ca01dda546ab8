-- uses: clean_solar, clean_wind
SELECT area_id, datetime_utc, s.measured_mw AS solar_mw, w.measured_mw AS wind_mw
FROM clean_solar s
JOIN clean_wind w USING (area_id, datetime_utc, region)
JOIN areas USING (area_id)
WHERE region = zoom_region
