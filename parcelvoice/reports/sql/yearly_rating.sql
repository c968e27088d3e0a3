-- uses: core_orders core_order_reviews
SELECT year(order_purchase_timestamp)::INT AS purchase_year, count(DISTINCT order_id) AS total_orders,
       round_even(sum(review_score) / count(review_score) * 100, 0) / 100 AS avg_overall_rating
FROM core_orders LEFT JOIN core_order_reviews USING (order_id)
GROUP BY 1 ORDER BY 1
