-- uses: order_facts
SELECT customer_state, date_trunc('quarter', purchased_at)::DATE AS quarter, count(*) AS order_count,
       avg(promised_at::DATE - purchased_at::DATE) AS avg_promised_days, avg(delivery_days) AS avg_delivery_days,
       avg(is_late) * 100 AS late_pct, -list(lacking ORDER BY lacking)[(count(*) * 9 + 9) // 10] AS spare_days
FROM (SELECT *, ceil(epoch(delivered_at - promised_at) / 86400)::BIGINT AS lacking FROM order_facts)
WHERE is_late IS NOT NULL GROUP BY 1, 2
