-- uses: clean_load, clean_solar, clean_wind
SELECT area_id, datetime_utc, load_mw,
       s.measured_mw AS solar_mw,
       w.measured_mw AS wind_mw,
       solar_mw + wind_mw AS renewable_mw,
       renewable_mw / nullif(load_mw, 0) AS coverage_ratio,
       timezone('Europe/Brussels', datetime_utc)::DATE AS date_local,
       hour(timezone('Europe/Brussels', datetime_utc))::INTEGER AS hour,
       isodow(date_local) >= 6 AS is_weekend,
       ['winter', 'spring', 'summer', 'autumn'][month(date_local) % 12 // 3 + 1] AS season
FROM clean_load
LEFT JOIN clean_solar s USING (area_id, datetime_utc, region)
LEFT JOIN clean_wind w USING (area_id, datetime_utc, region)
