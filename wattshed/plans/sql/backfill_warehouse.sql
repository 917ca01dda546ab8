-- uses: numbers_then_and_now
SELECT area_id, datetime_utc, region, source,
       max(if(is_reloaded, feed_value, stored_value))
           FILTER (measure IN ('load_mw', 'measured_mw', 'ssrd_w_m2')) AS main_value,
       bool_or(is_reloaded AND status IS NOT NULL) AS is_backfilled
FROM (SELECT *, timezone('Europe/Brussels', datetime_utc)::DATE
                    BETWEEN DATE '2025-02-01' AND DATE '2026-01-31' AS is_reloaded
      FROM numbers_then_and_now)
WHERE if(is_reloaded, in_feeds, in_store)
GROUP BY ALL
