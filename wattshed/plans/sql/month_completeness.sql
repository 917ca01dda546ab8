-- uses: prepare_grid
SELECT area_id, month_start, count(DISTINCT valid_time) AS n_times,
       count(u10) AS n_u10, count(v10) AS n_v10, count(ssrd) AS n_ssrd,
       n_u10 > 0 AND n_v10 > 0 AND n_ssrd > 0 AS is_complete
FROM (SELECT area_id, (DATE '2023-09-01' + to_months(unnest(range(36))::INTEGER))::DATE AS month_start
      FROM (SELECT DISTINCT area_id FROM weather_cells))
LEFT JOIN (SELECT *, date_trunc('month', timezone('UTC', valid_time))::DATE AS month_start
           FROM prepare_grid) USING (area_id, month_start)
GROUP BY area_id, month_start
