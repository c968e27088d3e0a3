-- uses: core_orders
SELECT * FROM core_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY
    order_delivered_customer_date DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
    order_approved_at DESC NULLS LAST, order_estimated_delivery_date DESC, order_purchase_timestamp DESC,
    order_status DESC, customer_id DESC) = 1
