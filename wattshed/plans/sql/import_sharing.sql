-- uses: covered_rows
WITH bids AS (
    SELECT area_id, datetime_utc, renewable_mw - load_mw / 2 AS surplus,
           0.1 * avg(load_mw) OVER (PARTITION BY area_id) AS limit_mw,
           least(greatest(surplus, 0), limit_mw) AS offer,
           least(greatest(-surplus, 0), limit_mw) AS request
    FROM covered_rows
    WHERE load_mw > 0
), flows AS (
    SELECT *, least(offered, requested) AS traded,
           if(traded > 0, request * (traded / requested) - offer * (traded / offered), 0) AS flow
    FROM bids JOIN (SELECT datetime_utc, sum(offer) AS offered, sum(request) AS requested
                    FROM bids GROUP BY ALL) USING (datetime_utc)
)
SELECT area_id, datetime_utc, round(surplus, 6) AS surplus_mw, round(flow, 6) AS flow_mw,
       round(greatest(-surplus - flow, 0), 6) AS unmet_mw
FROM flows
