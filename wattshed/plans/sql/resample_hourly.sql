-- uses: fact_generation
SELECT area_id, region, source, to_timestamp(floor(epoch(datetime_utc) / 3600) * 3600) AS hour_utc,
       count(*) AS n_rows, count(measured_mw) AS n_values, avg(measured_mw) AS mean_mw
FROM fact_generation
GROUP BY ALL
