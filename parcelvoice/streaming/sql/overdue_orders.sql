-- uses: current_orders
WITH timed AS (SELECT *, (SELECT max(order_purchase_timestamp) FROM core_orders) AS clock FROM current_orders)
SELECT order_id, order_status, order_estimated_delivery_date AS promised_at,
       clock::DATE - promised_at::DATE AS days_overdue,
       if(order_delivered_carrier_date IS NULL, 'seller', 'carrier') AS waiting_on
FROM timed
WHERE order_delivered_customer_date IS NULL AND order_status NOT IN ('delivered', 'canceled', 'unavailable')
  AND promised_at < clock
