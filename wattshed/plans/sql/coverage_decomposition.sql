-- uses: covered_rows
WITH hours AS (
    SELECT area_id, season, hour, to_timestamp(floor(epoch(datetime_utc) / 3600) * 3600) AS hour_utc,
           avg(coverage_ratio) AS coverage
    FROM covered_rows
    GROUP BY ALL
)
SELECT area_id, hour_utc, coverage, trend,
       round(avg(coverage - trend) OVER alike, 9) AS daily_cycle,
       round(coverage - trend - avg(coverage - trend) OVER alike, 9) AS remainder
FROM (SELECT *, avg(coverage) OVER (PARTITION BY area_id ORDER BY epoch(hour_utc) / 3600
                                    RANGE BETWEEN 84 PRECEDING AND 84 FOLLOWING) AS trend
      FROM hours)
WINDOW alike AS (PARTITION BY area_id, season, hour)
