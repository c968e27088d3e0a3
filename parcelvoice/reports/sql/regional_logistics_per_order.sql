-- uses: item_facts
WITH orders AS (
    SELECT customer_state, customer_city, count(*) AS total_orders, avg(review_score) AS avg_review_score,
           count(*) FILTER (is_late = 1) / count(*) * 100 AS pct_orders_late
    FROM order_facts GROUP BY 1, 2
), items AS (
    SELECT customer_state, customer_city, avg(freight_value) AS avg_freight_value,
           count(DISTINCT order_id) FILTER (seller_state NOT IN ('', customer_state) AND customer_state <> '')
               AS interstate
    FROM item_facts JOIN order_facts USING (order_id) GROUP BY 1, 2
)
SELECT orders.*, avg_freight_value, coalesce(interstate, 0) / total_orders * 100 AS pct_interstate_orders
FROM orders LEFT JOIN items USING (customer_state, customer_city)
