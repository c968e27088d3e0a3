-- uses: core_orders
WITH o(order_id, customer_id, status, bought, approved, handed, arrived, promised) AS (FROM core_orders)
SELECT order_id, rule, count(*) AS row_count
FROM (
    SELECT order_id, 'approved_before_purchase' AS rule FROM o WHERE approved < bought
    UNION ALL SELECT order_id, 'handed_before_purchase' FROM o WHERE handed < bought
    UNION ALL SELECT order_id, 'delivered_before_handed' FROM o WHERE arrived < handed
    UNION ALL SELECT order_id, 'delivered_without_time' FROM o
              WHERE status = 'delivered' AND (handed IS NULL OR arrived IS NULL)
    UNION ALL SELECT order_id, 'time_without_delivered' FROM o WHERE status <> 'delivered' AND arrived IS NOT NULL
)
GROUP BY ALL
