-- uses: coverage_view
SELECT * FROM coverage_view
