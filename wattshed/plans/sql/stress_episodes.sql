-- uses: stress_flags
WITH marked AS (
    SELECT *, if(epoch(datetime_utc) - lag(epoch(datetime_utc)) OVER w <= 900, 0, 1) AS starts_run
    FROM stress_flags
    WHERE is_stress
    WINDOW w AS (PARTITION BY area_id ORDER BY datetime_utc)
)
SELECT area_id, min(datetime_utc) AS first_utc, max(datetime_utc) AS last_utc, count(*) AS n_qh,
       min(coverage_ratio) AS min_coverage, max(residual_mw) AS peak_residual_mw,
       sum(residual_mw) / 4 AS residual_mwh
FROM (SELECT *, sum(starts_run) OVER (PARTITION BY area_id ORDER BY datetime_utc) AS run FROM marked)
GROUP BY area_id, run
