-- uses: readings
-- Every number of every fact, as of the last full load and as of now.
WITH cutoffs(is_stored, cutoff) AS (
    VALUES (true, TIMESTAMPTZ '2026-02-01 00:00:00Z'), (false, TIMESTAMPTZ 'infinity')
), newest_readings AS (
    SELECT *
    FROM readings JOIN areas USING (area_id) JOIN cutoffs ON fetched_at < cutoff
    WHERE CASE kind WHEN 'load' THEN true
                    WHEN 'solar' THEN region IS NOT NULL
                    ELSE region <> coverage_region END
    QUALIFY row_number() OVER (
        PARTITION BY is_stored, kind, area_id, datetime_utc, region, gridconnectiontype
        ORDER BY fetched_at DESC, reading_id DESC) = 1
), electricity AS (
    SELECT is_stored, area_id, datetime_utc, counts_for AS region, kind AS source,
           sum(measured_mw) AS mw, sum(dayahead_mw) AS forecast, sum(capacity_mw) AS capacity,
           if(kind = 'solar', sum(load_factor), mw / nullif(capacity, 0)) AS factor
    FROM (SELECT *, unnest(CASE kind WHEN 'load' THEN [coverage_region]
                                     WHEN 'solar' THEN [region]
                                     ELSE [region, coverage_region] END) AS counts_for
          FROM newest_readings)
    GROUP BY is_stored, area_id, datetime_utc, counts_for, kind
), newest_cells AS (
    SELECT is_stored, area_id, valid_time, latitude, longitude, cos(radians(latitude)) AS weight,
           if(isfinite(u10), u10, NULL) AS u, if(isfinite(v10), v10, NULL) AS v,
           if(isfinite(ssrd), ssrd, NULL) AS joules
    FROM weather_cells JOIN cutoffs ON fetched_at < cutoff
    WHERE valid_time >= TIMESTAMPTZ '2023-09-01 00:00:00Z'
    QUALIFY row_number() OVER (PARTITION BY is_stored, area_id, valid_time, latitude, longitude
                               ORDER BY fetched_at DESC, reading_id DESC) = 1
), cell_numbers AS (
    SELECT *, unnest(['ssrd_j_m2', 'ssrd_w_m2', 'u10_ms', 'v10_ms', 'wind_speed_ms']) AS measure,
           unnest([joules, joules / 3600, u, v, sqrt(u * u + v * v)]) AS number
    FROM (SELECT DISTINCT newest_cells.*, region
          FROM newest_cells JOIN region_boxes USING (area_id)
          WHERE latitude BETWEEN south AND north AND longitude BETWEEN west AND east)
), numbers AS (
    SELECT is_stored, area_id, datetime_utc, region, source,
           unnest(if(source = 'load', ['load_mw', 'dayahead_mw'],
                     ['measured_mw', 'dayahead_mw', 'capacity_mw', 'load_factor'])) AS measure,
           unnest(if(source = 'load', [mw, forecast], [mw, forecast, capacity, factor])) AS number
    FROM electricity
    UNION ALL
    SELECT is_stored, area_id, valid_time, region, 'weather', measure,
           sum(number * weight) / sum(weight) FILTER (number IS NOT NULL)
    FROM cell_numbers
    GROUP BY ALL
), paired AS (
    SELECT area_id, datetime_utc, region, source, measure,
           bool_or(is_stored) AS in_store, bool_or(NOT is_stored) AS in_feeds,
           max(number) FILTER (is_stored) AS stored_value,
           max(number) FILTER (NOT is_stored) AS feed_value
    FROM numbers
    WHERE datetime_utc >= TIMESTAMPTZ '2023-08-31 22:00:00Z'
      AND datetime_utc < TIMESTAMPTZ '2026-08-31 22:00:00Z'
    GROUP BY ALL
)
SELECT *, CASE WHEN NOT in_store THEN 'missing'
               WHEN NOT in_feeds THEN 'extra'
               WHEN (stored_value IS NULL) <> (feed_value IS NULL)
                    OR abs(feed_value - stored_value) > 0.000001 THEN 'changed' END AS status
FROM paired
