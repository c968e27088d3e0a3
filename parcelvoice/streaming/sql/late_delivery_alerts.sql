-- uses: core_orders core_order_reviews
SELECT DISTINCT order_id, review_id, review_answer_timestamp AS answered_at, review_score,
       order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS days_delay
FROM core_orders JOIN core_order_reviews USING (order_id)
WHERE order_status = 'delivered' AND order_delivered_customer_date > order_estimated_delivery_date
  AND review_score IN (1, 2)
  AND answered_at BETWEEN order_purchase_timestamp AND order_purchase_timestamp + INTERVAL 60 DAY
