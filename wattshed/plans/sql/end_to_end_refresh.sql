-- uses: scan_series_csv, ingest_series_files, ingest_weather_series
WITH used AS (
    SELECT l.*, coverage_region, zoom_region
    FROM scan_series_csv l
    JOIN (SELECT DISTINCT file_id, fetched_at FROM series_files) USING (file_id)
    JOIN areas USING (area_id)
    WHERE file_id IN (SELECT file_id FROM ingest_series_files WHERE is_current)
      AND datetime_utc >= TIMESTAMPTZ '2023-08-31 22:00:00Z'
      AND datetime_utc < TIMESTAMPTZ '2026-08-31 22:00:00Z'
      AND (kind IN ('load', 'solar') OR kind = 'wind' AND region <> coverage_region)
    QUALIFY row_number() OVER (
        PARTITION BY kind, area_id, datetime_utc,
                     if(kind = 'load', NULL, region), if(kind = 'wind', gridconnectiontype, NULL)
        ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
), quarter_hours AS (
    SELECT area_id,
           sum(measured_mw) FILTER (kind = 'solar' AND region = coverage_region) AS solar_mw,
           sum(measured_mw) FILTER (kind = 'wind') AS wind_mw,
           (solar_mw + wind_mw) / nullif(sum(measured_mw) FILTER (kind = 'load'), 0) AS ratio
    FROM used
    GROUP BY area_id, datetime_utc
    HAVING bool_or(kind = 'load')
), zoom_hours AS (
    SELECT area_id, zoom_region AS region,
           to_timestamp(floor(epoch(instant) / 3600) * 3600) AS datetime_utc,
           avg(mw) FILTER (kind = 'solar') AS solar_mw, avg(mw) FILTER (kind = 'wind') AS wind_mw
    FROM (SELECT area_id, zoom_region, kind, datetime_utc AS instant, sum(measured_mw) AS mw
          FROM used
          WHERE kind <> 'load' AND region = zoom_region
             OR kind = 'wind' AND zoom_region = coverage_region
          GROUP BY ALL)
    GROUP BY ALL
    HAVING count(DISTINCT kind) = 2
)
SELECT c.*, coalesce(n_hours, 0) AS n_hours, corr_solar_ssrd, corr_wind_speed
FROM (SELECT area_id, count(*) AS n_qh, count(ratio) AS n_coverage,
             avg(ratio) AS mean_coverage, median(ratio) AS median_coverage,
             nullif(corr(solar_mw, wind_mw), 'NaN') AS corr_solar_wind
      FROM quarter_hours
      GROUP BY ALL) c
LEFT JOIN (SELECT area_id, count(*) AS n_hours,
                  nullif(corr(solar_mw, ssrd), 'NaN') AS corr_solar_ssrd,
                  nullif(corr(wind_mw, wind_speed), 'NaN') AS corr_wind_speed
           FROM zoom_hours JOIN ingest_weather_series USING (area_id, region, datetime_utc)
           GROUP BY ALL) USING (area_id)
