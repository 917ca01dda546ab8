-- uses: analyze_and_export
SELECT *
FROM analyze_and_export
UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (area_id))))
