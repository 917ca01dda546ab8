-- uses: coverage_view
SELECT area_id,
       avg(solar_mw) FILTER (load_pct >= 0.9) AS solar_mw_peak,
       avg(solar_mw) FILTER (load_pct < 0.9) AS solar_mw_offpeak,
       avg(wind_mw) FILTER (load_pct >= 0.9) AS wind_mw_peak,
       avg(wind_mw) FILTER (load_pct < 0.9) AS wind_mw_offpeak,
       avg(load_mw) FILTER (load_pct >= 0.9) AS load_mw_peak,
       avg(load_mw) FILTER (load_pct < 0.9) AS load_mw_offpeak,
       avg(solar_mw / nullif(load_mw, 0)) FILTER (load_pct >= 0.9) AS solar_load_share_peak,
       avg(solar_mw / nullif(load_mw, 0)) FILTER (load_pct < 0.9) AS solar_load_share_offpeak,
       avg(coverage_ratio) FILTER (load_pct >= 0.9) AS coverage_peak,
       avg(coverage_ratio) FILTER (load_pct < 0.9) AS coverage_offpeak,
       nullif(corr(solar_mw, load_mw), 'NaN') AS corr_solar_load,
       nullif(corr(wind_mw, load_mw), 'NaN') AS corr_wind_load
FROM (SELECT *, percent_rank() OVER (PARTITION BY area_id ORDER BY load_mw) AS load_pct
      FROM coverage_view
      WHERE season = 'summer' AND load_mw + renewable_mw IS NOT NULL)
GROUP BY ALL
