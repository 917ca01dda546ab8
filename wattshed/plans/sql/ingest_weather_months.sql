-- uses: chosen_grids
WITH RECURSIVE downloads AS (
    SELECT *, row_number() OVER (PARTITION BY area_id, month_start ORDER BY fetched_at, archive_id) AS turn,
           (SELECT count(*) FROM chosen_grids c WHERE c.archive_id = a.archive_id)::INTEGER
               AS n_variables
    FROM (SELECT DISTINCT * EXCLUDE (grids) FROM grid_archives) a
), replay AS (
    SELECT DISTINCT area_id, month_start, 0::BIGINT AS turn, '' AS status, 0 AS n_stored
    FROM downloads
    UNION ALL
    SELECT area_id, month_start, d.turn,
           CASE WHEN month_start NOT BETWEEN DATE '2023-09-01' AND DATE '2026-08-31' THEN 'outside'
                WHEN n_stored = 3 AND NOT forced THEN 'skipped'
                WHEN n_variables = 0 THEN 'failed'
                ELSE 'landed' END AS outcome,
           if(outcome = 'landed', n_variables, n_stored)
    FROM replay r JOIN downloads d USING (area_id, month_start)
    WHERE d.turn = r.turn + 1
)
SELECT archive_id, area_id, month_start, n_variables, status,
       status = 'landed' AND turn = max(turn) OVER (PARTITION BY area_id, month_start, status)
           AS is_current
FROM downloads JOIN replay USING (area_id, month_start, turn)
