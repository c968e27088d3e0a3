-- uses: item_facts
SELECT coalesce(list_max([km FOR km IN [0, 50, 200, 500, 1000, 2000] IF km <= distance_km]), -1) AS from_km,
       count(*) AS item_count, count(DISTINCT order_id) AS order_count, avg(freight_value) AS avg_freight,
       avg(delivery_days) AS avg_delivery_days, avg(is_late) * 100 AS late_pct, avg(review_score) AS avg_score
FROM item_facts JOIN order_facts USING (order_id) WHERE is_late IS NOT NULL GROUP BY 1
