SELECT kind, reading_id, area_id, datetime AS raw_datetime,
       CASE WHEN regexp_full_match(datetime,
                '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(datetime || if(length(datetime) = 19, 'Z', '') AS TIMESTAMPTZ)
       END AS datetime_utc,
       region, gridconnectiontype,
       if(isfinite(measured), measured, NULL) AS measured_mw,
       if(isfinite(dayaheadforecast), dayaheadforecast, NULL) AS dayahead_mw,
       if(isfinite(monitoredcapacity), monitoredcapacity, NULL) AS capacity_mw,
       if(isfinite(loadfactor), loadfactor, NULL) AS load_factor,
       fetched_at
FROM (SELECT 'load' AS kind, totalload AS measured, * FROM load_readings
      UNION ALL BY NAME SELECT 'solar' AS kind, * FROM solar_readings
      UNION ALL BY NAME SELECT 'wind' AS kind, * FROM wind_readings)
