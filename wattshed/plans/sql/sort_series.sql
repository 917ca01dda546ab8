-- uses: all_series
SELECT area_id, datetime_utc, region, source, measured_mw
FROM all_series
ORDER BY ALL
