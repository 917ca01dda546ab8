-- uses: covered_rows
WITH scaled AS (
    SELECT area_id, solar_pct, wind_pct, season, hour, load_mw,
           solar_mw * (solar_pct / 100) + wind_mw * (wind_pct / 100) AS output_mw
    FROM covered_rows,
         unnest([100, 150, 200, 300]) s(solar_pct),
         unnest([100, 150, 200, 300]) w(wind_pct)
), evenings AS (
    SELECT area_id, solar_pct, wind_pct, avg(coverage) AS winter_evening_coverage
    FROM (SELECT area_id, solar_pct, wind_pct, hour, avg(output_mw / load_mw) AS coverage
          FROM scaled
          WHERE season = 'winter' AND hour BETWEEN 16 AND 19
          GROUP BY ALL)
    GROUP BY ALL
)
SELECT area_id, solar_pct, wind_pct, avg(output_mw / load_mw) AS mean_coverage,
       winter_evening_coverage,
       avg(output_mw / load_mw) FILTER (season = 'summer' AND hour = 14) AS summer_midday_coverage,
       round(sum(greatest(load_mw - output_mw, 0)) / 4, 6) AS uncovered_mwh,
       round(sum(greatest(output_mw - load_mw, 0)) / 4, 6) AS surplus_mwh,
       max(load_mw - output_mw) AS peak_residual_mw
FROM scaled LEFT JOIN evenings USING (area_id, solar_pct, wind_pct)
GROUP BY ALL
