-- uses: fact_generation
SELECT area_id, region, source, span, count(*) AS n_qh,
       sum(measured_mw) / 4 AS energy_mwh, max(measured_mw) AS peak_mw,
       sum(measured_mw) FILTER (capacity_mw > 0) / sum(capacity_mw) FILTER (capacity_mw > 0)
           AS capacity_factor
FROM (SELECT *, unnest([strftime(timezone('Europe/Brussels', datetime_utc), '%Y-%m'),
                        strftime(timezone('Europe/Brussels', datetime_utc), '%Y'),
                        'all']) AS span
      FROM fact_generation)
WHERE measured_mw IS NOT NULL
GROUP BY ALL
