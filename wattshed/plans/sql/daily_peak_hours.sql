-- uses: coverage_view
SELECT area_id, date_local,
       first(hour ORDER BY load_mw DESC, datetime_utc) AS hour_max_load,
       first(hour ORDER BY solar_mw DESC, datetime_utc) AS hour_max_solar
FROM coverage_view
WHERE season = 'summer' AND load_mw + solar_mw IS NOT NULL
GROUP BY ALL
