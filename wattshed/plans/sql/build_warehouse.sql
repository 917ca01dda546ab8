-- uses: fact_rows, observed_instants, dim_region
SELECT table_name, count(area_id) AS n_rows,
       min(datetime_utc) AS first_utc, max(datetime_utc) AS last_utc,
       count(control) AS n_values, sum(control) AS value_sum
FROM (VALUES ('fact_load'), ('fact_generation'), ('fact_weather')) facts(table_name)
LEFT JOIN fact_rows USING (table_name)
GROUP BY ALL
UNION ALL
SELECT 'dim_datetime', count(*), min(datetime_utc), max(datetime_utc), NULL, NULL
FROM observed_instants
UNION ALL
SELECT 'dim_region', count(*), NULL, NULL, NULL, NULL FROM dim_region
UNION ALL
SELECT 'dim_source', 2, NULL, NULL, NULL, NULL
