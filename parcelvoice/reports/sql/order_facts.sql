-- uses: current_orders core_order_reviews
WITH buyers AS (
    FROM raw_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY customer_state, customer_city, customer_zip_code_prefix, customer_unique_id) = 1
), scores AS (
    SELECT order_id, avg(review_score) AS review_score
    FROM (SELECT DISTINCT * FROM core_order_reviews WHERE review_score BETWEEN 1 AND 5) GROUP BY 1
)
SELECT order_id, order_status, order_purchase_timestamp AS purchased_at, order_delivered_carrier_date AS handed_at,
       order_delivered_customer_date AS delivered_at, order_estimated_delivery_date AS promised_at,
       coalesce(customer_state, '') AS customer_state, coalesce(customer_city, '') AS customer_city,
       coalesce(customer_zip_code_prefix, '') AS customer_zip, coalesce(customer_unique_id, '') AS buyer_id,
       review_score,
       CASE WHEN order_status = 'delivered' THEN (delivered_at > promised_at)::INT END AS is_late,
       CASE WHEN order_status = 'delivered' THEN delivered_at::DATE - promised_at::DATE END AS days_delay,
       CASE WHEN order_status = 'delivered' THEN delivered_at::DATE - purchased_at::DATE END AS delivery_days
FROM current_orders LEFT JOIN buyers USING (customer_id) LEFT JOIN scores USING (order_id)
