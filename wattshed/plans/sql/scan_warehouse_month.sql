-- uses: coverage_view
SELECT * FROM coverage_view WHERE date_local BETWEEN DATE '2026-08-01' AND DATE '2026-08-31'
