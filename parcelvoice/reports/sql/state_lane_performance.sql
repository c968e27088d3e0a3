-- uses: item_facts
WITH parcels AS (SELECT order_id, seller_id, seller_state, sum(freight_value) AS freight FROM item_facts GROUP BY ALL)
SELECT seller_state, customer_state, count(*) AS shipments, avg(is_late) * 100 AS late_pct,
       list(delivery_days ORDER BY delivery_days)[(count(*) + 1) // 2] AS p50_days,
       list(delivery_days ORDER BY delivery_days)[(count(*) * 9 + 9) // 10] AS p90_days,
       avg(freight) AS avg_freight, avg(review_score) AS avg_score
FROM parcels JOIN order_facts USING (order_id) WHERE is_late IS NOT NULL GROUP BY 1, 2
