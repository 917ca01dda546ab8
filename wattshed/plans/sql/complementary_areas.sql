-- uses: coverage_daily
WITH partners AS (
    SELECT a.area_id, b.area_id AS partner_id, count(*) AS n_days, corr(a.coverage, b.coverage) AS r
    FROM coverage_daily a JOIN coverage_daily b USING (date_local)
    WHERE a.area_id <> b.area_id
    GROUP BY ALL
    HAVING count(*) >= 7 AND min(a.coverage) < max(a.coverage) AND min(b.coverage) < max(b.coverage)
)
SELECT area_id, count(partner_id) AS n_partners, avg(r) AS mean_correlation,
       first(partner_id ORDER BY round(r, 9), partner_id) AS best_area_id,
       first(r ORDER BY round(r, 9), partner_id) AS best_correlation,
       first(n_days ORDER BY round(r, 9), partner_id) AS n_shared_days
FROM (SELECT DISTINCT area_id FROM coverage_daily) LEFT JOIN partners USING (area_id)
GROUP BY ALL
