WITH texts AS (
    SELECT *, string_split_regex(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM (SELECT DISTINCT * FROM series_files)
)
SELECT *,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN [if(field LIKE '"%', replace(field[2:-3], '""', '"'), field[:-2])
                  FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')]
       END AS fields
FROM (SELECT file_id, area_id, kind, unnest(lines) AS line,
             generate_subscripts(lines, 1)::INTEGER AS line_no
      FROM texts)
