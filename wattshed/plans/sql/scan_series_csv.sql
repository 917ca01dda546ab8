-- uses: csv_lines
WITH named AS (
    SELECT l.file_id, l.line_no, l.area_id, l.kind,
           l.fields[list_position(h.fields, 'datetime')] AS datetime,
           nullif(l.fields[list_position(h.fields, 'region')], '') AS region,
           nullif(l.fields[list_position(h.fields, 'gridconnectiontype')], '') AS gridconnectiontype,
           [if(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), NULL)
            FOR field IN l.fields] AS numbers,
           h.fields AS names
    FROM csv_lines l JOIN csv_lines h ON h.file_id = l.file_id AND h.line_no = 1
    WHERE l.line_no > 1 AND len(l.fields) = len(h.fields)
)
SELECT file_id, line_no, area_id, kind,
       CASE WHEN regexp_full_match(datetime,
                '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(datetime || if(length(datetime) = 19, 'Z', '') AS TIMESTAMPTZ)
       END AS datetime_utc,
       region, gridconnectiontype,
       numbers[list_position(names, if(kind = 'load', 'totalload', 'measured'))] AS measured_mw,
       numbers[list_position(names, 'dayaheadforecast')] AS dayahead_mw,
       numbers[list_position(names, 'monitoredcapacity')] AS capacity_mw,
       numbers[list_position(names, 'loadfactor')] AS load_factor
FROM named
WHERE datetime_utc IS NOT NULL
