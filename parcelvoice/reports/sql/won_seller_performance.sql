-- uses: core_closed_deals item_facts
WITH wins AS (
    SELECT seller_id, min(won_date) AS won_at
    FROM core_closed_deals WHERE seller_id <> '' GROUP BY 1 HAVING won_at IS NOT NULL
), early AS (
    SELECT seller_id, order_id, purchased_at, review_score,
           sum(price) AS prices, count(*) AS n, sum(shipped_late) AS late
    FROM wins JOIN item_facts USING (seller_id) JOIN order_facts USING (order_id)
    WHERE purchased_at >= won_at AND purchased_at < won_at + INTERVAL 180 DAY GROUP BY ALL
)
SELECT seller_id, won_at, count(order_id) AS order_count, coalesce(sum(prices), 0) AS revenue,
       min(purchased_at)::DATE - won_at::DATE AS days_to_first_order, sum(late) / sum(n) * 100 AS late_shipping_pct,
       avg(review_score) AS avg_score
FROM wins LEFT JOIN early USING (seller_id) GROUP BY 1, 2
