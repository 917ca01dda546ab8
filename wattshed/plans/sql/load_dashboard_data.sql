-- uses: coverage_overall, coverage_by_season, coverage_by_hour_season, coverage_daily_ma7
-- uses: summer_peaks, summer_hour_band, solar_load_corr_by_season, weather_sensitivity
-- uses: weather_sensitivity_by_season, complementarity_overall, complementarity_by_season
-- uses: stress_overall, stress_by_season, stress_by_hour
SELECT 'coverage_overall' AS report, area_id, 'all' AS row_key,
       metric, metric_value
FROM coverage_overall UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (COLUMNS(* EXCLUDE (area_id))))
UNION ALL
SELECT 'coverage_by_season' AS report, area_id, concat_ws('/', season) AS row_key,
       metric, metric_value
FROM coverage_by_season UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (COLUMNS(* EXCLUDE (area_id, season))))
UNION ALL
SELECT 'coverage_by_hour_season' AS report, area_id, concat_ws('/', season, hour) AS row_key,
       metric, metric_value
FROM coverage_by_hour_season UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (COLUMNS(* EXCLUDE (area_id, season, hour))))
UNION ALL
SELECT 'coverage_daily_ma7' AS report, area_id, concat_ws('/', date_local) AS row_key,
       metric, metric_value
FROM coverage_daily_ma7 UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (COLUMNS(* EXCLUDE (area_id, date_local))))
UNION ALL
SELECT 'summer_peaks' AS report, area_id, 'all' AS row_key,
       metric, metric_value
FROM summer_peaks UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (COLUMNS(* EXCLUDE (area_id))))
UNION ALL
SELECT 'summer_hour_band' AS report, area_id, concat_ws('/', hour_band) AS row_key,
       metric, metric_value
FROM summer_hour_band UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (COLUMNS(* EXCLUDE (area_id, hour_band, band_order))))
UNION ALL
SELECT 'solar_load_corr_by_season' AS report, area_id, concat_ws('/', season) AS row_key,
       metric, metric_value
FROM solar_load_corr_by_season UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (COLUMNS(* EXCLUDE (area_id, season))))
UNION ALL
SELECT 'weather_sensitivity' AS report, area_id, 'all' AS row_key,
       metric, metric_value
FROM weather_sensitivity UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (COLUMNS(* EXCLUDE (area_id))))
UNION ALL
SELECT 'weather_sensitivity_by_season' AS report, area_id, concat_ws('/', season) AS row_key,
       metric, metric_value
FROM weather_sensitivity_by_season UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (COLUMNS(* EXCLUDE (area_id, season))))
UNION ALL
SELECT 'complementarity_overall' AS report, area_id, 'all' AS row_key,
       metric, metric_value
FROM complementarity_overall UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (COLUMNS(* EXCLUDE (area_id))))
UNION ALL
SELECT 'complementarity_by_season' AS report, area_id, concat_ws('/', season) AS row_key,
       metric, metric_value
FROM complementarity_by_season UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (COLUMNS(* EXCLUDE (area_id, season))))
UNION ALL
SELECT 'stress_overall' AS report, area_id, 'all' AS row_key,
       metric, metric_value
FROM stress_overall UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (COLUMNS(* EXCLUDE (area_id))))
UNION ALL
SELECT 'stress_by_season' AS report, area_id, concat_ws('/', season) AS row_key,
       metric, metric_value
FROM stress_by_season UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (COLUMNS(* EXCLUDE (area_id, season))))
UNION ALL
SELECT 'stress_by_hour' AS report, area_id, concat_ws('/', hour) AS row_key,
       metric, metric_value
FROM stress_by_hour UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (COLUMNS(* EXCLUDE (area_id, hour, is_evening))))
