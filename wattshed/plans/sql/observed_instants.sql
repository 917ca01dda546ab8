-- uses: fact_rows
SELECT DISTINCT datetime_utc FROM fact_rows
