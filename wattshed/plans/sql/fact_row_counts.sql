-- uses: build_warehouse
SELECT table_name, n_rows, first_utc, last_utc
FROM build_warehouse
WHERE table_name LIKE 'fact%'
