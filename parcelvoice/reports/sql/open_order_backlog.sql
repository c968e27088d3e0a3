-- uses: order_facts
WITH open_days AS (
    SELECT customer_state, promised_at, unnest(generate_series(
        purchased_at::DATE, least(delivered_at::DATE - 1, (SELECT max(purchased_at)::DATE FROM order_facts)),
        INTERVAL 1 DAY))::DATE AS day
    FROM order_facts
    WHERE NOT (delivered_at IS NULL AND order_status IN ('delivered', 'canceled', 'unavailable'))
)
SELECT customer_state, day, count(*) AS open_orders, count(*) FILTER (day >= promised_at::DATE) AS overdue_orders
FROM open_days GROUP BY 1, 2
