-- uses: mart_product_seller_quality
WITH trading AS (
    SELECT product_category, seller_id, count(DISTINCT order_id) AS category_orders,
           seller_bayesian_rating, seller_late_shipping_rate
    FROM mart_product_seller_quality
    WHERE product_category <> '' AND seller_id <> '' AND seller_bayesian_rating IS NOT NULL
    GROUP BY ALL HAVING category_orders >= 3
)
SELECT product_category, side,
       (row_number() OVER (PARTITION BY product_category, side ORDER BY
           if(side = 'best', -1, 1) * seller_bayesian_rating, category_orders DESC, seller_id))::INT AS place,
       seller_id, category_orders, seller_bayesian_rating, seller_late_shipping_rate
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM trading) QUALIFY place <= 5
