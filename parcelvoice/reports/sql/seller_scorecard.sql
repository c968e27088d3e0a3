-- uses: core_order_items core_orders core_order_reviews
WITH sellers AS (
    SELECT seller_id, count(DISTINCT order_id) AS n, sum(coalesce(review_score, 0)) / count(*) AS own,
           count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) / count(*) AS late_share
    FROM core_order_items LEFT JOIN core_orders USING (order_id) LEFT JOIN core_order_reviews USING (order_id)
    GROUP BY seller_id
), market AS (SELECT sum(review_score) / count(*) AS prior FROM core_order_reviews)
SELECT seller_id, n AS total_seller_orders,
       round_even((n * own + 15 * (FROM market)) / (n + 15) * 100, 0) / 100 AS seller_bayesian_rating,
       round_even(late_share * 100 * 100, 0) / 100 AS seller_late_shipping_rate
FROM sellers
