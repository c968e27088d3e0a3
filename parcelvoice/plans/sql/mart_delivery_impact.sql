-- uses: core_orders core_order_reviews order_freight_ratio
WITH deliveries(order_id, customer_id, status, bought, approved, handed, arrived, promised) AS (FROM core_orders)
SELECT order_id, customer_id, coalesce(review_score, 0)::SMALLINT AS review_score,
       bought AS purchase_date, promised AS estimated_delivery_date, arrived AS actual_delivery_date,
       coalesce(arrived > promised, false)::INT AS is_late,
       coalesce(arrived::DATE - promised::DATE, 0) AS days_delay,
       coalesce(handed::DATE - bought::DATE, 0) AS seller_handling_days,
       coalesce(arrived::DATE - handed::DATE, 0) AS carrier_transit_days,
       CASE WHEN f.order_id IS NULL THEN 0 ELSE f.freight_value_pct END AS freight_value_pct
FROM deliveries LEFT JOIN core_order_reviews USING (order_id) LEFT JOIN order_freight_ratio f USING (order_id)
WHERE status = 'delivered'
