-- uses: readings, fact_generation
WITH early AS (
    SELECT *
    FROM readings JOIN areas USING (area_id)
    WHERE fetched_at < TIMESTAMPTZ '2026-02-01 00:00:00Z'
      AND (kind = 'solar' OR kind = 'wind' AND region <> coverage_region)
    QUALIFY row_number() OVER (PARTITION BY kind, area_id, datetime_utc, region, gridconnectiontype
                               ORDER BY fetched_at DESC, reading_id DESC) = 1
), stored AS (
    SELECT area_id, datetime_utc, counts_for AS region, kind AS source,
           sum(measured_mw) AS old_mw, count(*) AS n_parts
    FROM (SELECT *, unnest(if(kind = 'wind', [region, coverage_region], [region])) AS counts_for
          FROM early)
    GROUP BY ALL
)
SELECT area_id, datetime_utc, region, source,
       if(n_parts IS NULL, 'inserted', 'updated') AS action, old_mw, measured_mw AS new_mw
FROM fact_generation LEFT JOIN stored USING (area_id, datetime_utc, region, source)
WHERE n_parts IS NULL OR (old_mw IS NULL) <> (new_mw IS NULL) OR abs(new_mw - old_mw) > 0.000001
