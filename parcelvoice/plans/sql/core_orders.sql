-- uses: normalize_timestamps
SELECT order_id, customer_id, order_status,
       p.parsed_at AS order_purchase_timestamp, a.parsed_at AS order_approved_at,
       h.parsed_at AS order_delivered_carrier_date, d.parsed_at AS order_delivered_customer_date,
       e.parsed_at AS order_estimated_delivery_date
FROM raw_orders o
JOIN normalize_timestamps p ON p.raw_value = o.order_purchase_timestamp
JOIN normalize_timestamps e ON e.raw_value = o.order_estimated_delivery_date
LEFT JOIN normalize_timestamps a ON a.raw_value = o.order_approved_at
LEFT JOIN normalize_timestamps h ON h.raw_value = o.order_delivered_carrier_date
LEFT JOIN normalize_timestamps d ON d.raw_value = o.order_delivered_customer_date
WHERE p.parsed_at IS NOT NULL AND e.parsed_at IS NOT NULL
  AND (a.raw_value IS NULL OR a.parsed_at IS NOT NULL)
  AND (h.raw_value IS NULL OR h.parsed_at IS NOT NULL)
  AND (d.raw_value IS NULL OR d.parsed_at IS NOT NULL)
