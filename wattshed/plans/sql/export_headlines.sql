-- uses: analyze_and_export
SELECT * FROM analyze_and_export
