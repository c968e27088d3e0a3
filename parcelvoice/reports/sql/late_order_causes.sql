-- uses: order_facts core_order_items
WITH late AS (
    SELECT order_id, date_diff('second', promised_at, delivered_at) AS late_seconds,
           date_diff('second', min(shipping_limit_date), handed_at) AS overrun
    FROM order_facts LEFT JOIN core_order_items USING (order_id)
    WHERE is_late = 1 GROUP BY order_id, promised_at, delivered_at, handed_at
)
SELECT order_id, late_seconds, if(overrun < 0, 0, overrun) AS seller_overrun_seconds,
       CASE WHEN overrun IS NULL THEN 'unknown' WHEN overrun <= 0 THEN 'carrier'
            WHEN overrun >= late_seconds THEN 'seller' ELSE 'both' END AS cause
FROM late
