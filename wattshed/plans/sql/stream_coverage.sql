-- uses: coverage_view
SELECT * EXCLUDE (date_local, hour, is_weekend, season) FROM coverage_view
