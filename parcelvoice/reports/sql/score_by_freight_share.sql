-- uses: order_facts order_freight_ratio
WITH ranked AS (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY freight_value_pct) - 1) // count(*) OVER ())::INT AS decile
    FROM order_facts JOIN order_freight_ratio USING (order_id)
    WHERE is_late IS NOT NULL AND review_score IS NOT NULL AND freight_value_pct IS NOT NULL
)
SELECT decile, count(*) AS order_count, min(freight_value_pct) AS min_pct, max(freight_value_pct) AS max_pct,
       avg(review_score) AS avg_score, avg(review_score) FILTER (is_late = 0) AS punctual_avg_score
FROM ranked GROUP BY 1
