-- uses: coverage_view, dim_datetime
SELECT area_id, datetime_utc, coverage_ratio, dim_datetime.* EXCLUDE (datetime_utc)
FROM coverage_view JOIN dim_datetime USING (datetime_utc)
