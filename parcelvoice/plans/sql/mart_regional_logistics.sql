-- uses: core_orders core_customers core_order_reviews core_order_items core_sellers
WITH regions AS (
    SELECT coalesce(customer_state, '') AS state, coalesce(customer_city, '') AS city,
           count(*) AS combinations, count(DISTINCT order_id) AS orders, coalesce(sum(review_score), 0) AS scores,
           round_even(coalesce(sum(freight_value), 0) * 1e6, 0) / 1e6 AS freight,
           count(*) FILTER (order_delivered_customer_date > order_estimated_delivery_date) AS late,
           count(*) FILTER (coalesce(customer_state, '') <> coalesce(seller_state, '')) AS interstate
    FROM core_orders
    LEFT JOIN core_customers USING (customer_id)
    LEFT JOIN core_order_reviews USING (order_id)
    LEFT JOIN core_order_items USING (order_id)
    LEFT JOIN core_sellers USING (seller_id)
    GROUP BY 1, 2
)
SELECT state AS customer_state, city AS customer_city, orders AS total_orders,
       round_even(scores / combinations * 100, 0) / 100 AS avg_review_score,
       round_even(late / orders * 100 * 100, 0) / 100 AS pct_orders_late,
       round_even(freight / combinations * 100, 0) / 100 AS avg_freight_value,
       round_even(interstate / combinations * 100 * 100, 0) / 100 AS pct_interstate_shipments
FROM regions
