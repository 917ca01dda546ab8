-- uses: covered_rows, stress_limits
SELECT area_id, datetime_utc, load_mw, renewable_mw, load_limit_mw, renewable_limit_mw
FROM covered_rows JOIN stress_limits USING (area_id)
WHERE datetime_utc >= TIMESTAMPTZ '2025-08-31 22:00:00Z'
  AND round(load_mw, 6) >= round(load_limit_mw, 6)
  AND round(renewable_mw, 6) <= round(renewable_limit_mw, 6)
