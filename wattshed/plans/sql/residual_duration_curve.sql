-- uses: covered_rows
SELECT area_id, unnest(range(101))::INTEGER AS exceeded_pct,
       unnest(loads) AS load_mw, unnest(residuals) AS residual_mw
FROM (SELECT area_id,
             quantile_cont(load_mw, [(100 - i) / 100 FOR i IN range(101)]) AS loads,
             quantile_cont(residual_mw, [(100 - i) / 100 FOR i IN range(101)]) AS residuals
      FROM covered_rows
      GROUP BY ALL)
