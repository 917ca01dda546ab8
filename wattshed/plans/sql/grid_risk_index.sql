-- uses: coverage_view
WITH residuals AS (
    SELECT *, load_mw - renewable_mw AS residual_mw FROM coverage_view
), ranked AS (
    SELECT area_id, datetime_utc,
           percent_rank() OVER (PARTITION BY area_id ORDER BY round(residual_mw, 6)) AS residual_pct,
           if(load_mw > 0, least(greatest(residual_mw / load_mw, 0), 1), 0) AS uncovered_share
    FROM residuals
    WHERE residual_mw IS NOT NULL
)
SELECT a.area_id, a.datetime_utc, a.load_mw, a.residual_mw,
       a.residual_mw - b.residual_mw AS ramp_mw, residual_pct, uncovered_share,
       100 * uncovered_share * if(
           ramp_mw IS NULL OR a.load_mw = 0,
           residual_pct,
           0.8 * residual_pct + 0.2 * least(greatest(10 * ramp_mw / a.load_mw, 0), 1)
       ) AS risk_index,
       CASE WHEN round(risk_index, 6) >= 75 THEN 'critical'
            WHEN round(risk_index, 6) >= 60 THEN 'high'
            WHEN round(risk_index, 6) >= 40 THEN 'elevated'
            WHEN risk_index >= 0 THEN 'low' END AS risk_level,
       CASE WHEN a.load_mw IS NULL THEN 'missing_load'
            WHEN a.solar_mw IS NULL THEN 'missing_solar'
            WHEN a.wind_mw IS NULL THEN 'missing_wind' END AS unscored_because
FROM residuals a
LEFT JOIN ranked r ON r.area_id = a.area_id AND r.datetime_utc = a.datetime_utc
LEFT JOIN residuals b
  ON b.area_id = a.area_id AND epoch(b.datetime_utc) = epoch(a.datetime_utc) - 3600
