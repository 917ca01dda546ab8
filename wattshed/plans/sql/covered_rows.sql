-- uses: coverage_view
SELECT *, load_mw - renewable_mw AS residual_mw
FROM coverage_view
WHERE coverage_ratio IS NOT NULL
