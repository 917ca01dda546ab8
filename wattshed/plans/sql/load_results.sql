-- uses: load_dashboard_data
SELECT * FROM load_dashboard_data
