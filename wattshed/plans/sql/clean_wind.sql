-- uses: used_readings, wind_by_region
SELECT * FROM wind_by_region
UNION ALL
SELECT area_id, datetime_utc, coverage_region, kind AS source,
       sum(w.measured_mw) AS measured_mw,
       sum(w.dayahead_mw) AS dayahead_mw,
       sum(w.capacity_mw) AS capacity_mw,
       sum(w.measured_mw) / nullif(sum(w.capacity_mw), 0) AS load_factor
FROM used_readings w
WHERE kind = 'wind'
GROUP BY ALL
