-- uses: used_readings
SELECT area_id, datetime_utc, coverage_region AS region, measured_mw AS load_mw, dayahead_mw,
       reading_id, fetched_at
FROM used_readings
WHERE kind = 'load'
