-- uses: order_facts
WITH firsts AS (
    FROM order_facts WHERE buyer_id <> ''
    QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY purchased_at, order_id) = 1
), followed AS (
    SELECT *, EXISTS (FROM order_facts o WHERE o.buyer_id = f.buyer_id AND o.purchased_at > f.purchased_at
                      AND o.purchased_at <= f.purchased_at + INTERVAL 180 DAY) AS returned
    FROM firsts f WHERE purchased_at <= (SELECT max(purchased_at) FROM order_facts) - INTERVAL 180 DAY
)
SELECT date_trunc('quarter', purchased_at)::DATE AS cohort,
       CASE is_late WHEN 1 THEN 'late' WHEN 0 THEN 'on_time' ELSE 'not_completed' END AS delivery,
       CASE WHEN review_score <= 2 THEN 'low' WHEN review_score >= 4 THEN 'high'
            WHEN review_score IS NULL THEN 'none' ELSE 'middle' END AS rating,
       count(*) AS buyers, count(*) FILTER (returned) AS returned_buyers, returned_buyers / buyers * 100 AS return_pct
FROM followed GROUP BY 1, 2, 3
