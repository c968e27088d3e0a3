-- uses: item_facts
WITH parcels AS (
    SELECT seller_id, order_id, count(*) AS n, sum(shipped_late) AS late
    FROM item_facts WHERE seller_id <> '' GROUP BY ALL
)
SELECT seller_id, count(*) AS total_orders, count(review_score) AS rated_orders,
       (coalesce(sum(review_score), 0) + 15 * (SELECT avg(review_score) FROM order_facts)) / (rated_orders + 15)
           AS bayesian_rating,
       sum(n)::BIGINT AS item_count, sum(late) / sum(n) * 100 AS late_shipping_pct
FROM parcels JOIN order_facts USING (order_id) GROUP BY 1
