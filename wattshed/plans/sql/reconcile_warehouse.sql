-- uses: numbers_then_and_now
SELECT area_id, datetime_utc, region, source, status, measure, stored_value, feed_value
FROM numbers_then_and_now
WHERE status IS NOT NULL
