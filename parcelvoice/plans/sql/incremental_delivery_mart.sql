-- uses: mart_delivery_impact
SELECT *, order_id IN (
    SELECT order_id FROM core_orders WHERE order_purchase_timestamp >= '2023-10-01'
    UNION SELECT order_id FROM core_order_reviews WHERE review_answer_timestamp >= '2023-10-01') AS refreshed
FROM mart_delivery_impact
