-- uses: used_readings
SELECT area_id, datetime_utc, region, kind AS source,
       measured_mw, dayahead_mw, capacity_mw, load_factor
FROM used_readings
WHERE kind = 'solar'
