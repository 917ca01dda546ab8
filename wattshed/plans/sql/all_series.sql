-- uses: clean_load, fact_generation
SELECT area_id, datetime_utc, region, source, measured_mw, dayahead_mw FROM fact_generation
UNION ALL
SELECT area_id, datetime_utc, region, 'load', load_mw, dayahead_mw FROM clean_load
