-- uses: core_order_items core_order_reviews
WITH sole AS (
    SELECT order_id, any_value(product_id) AS product_id
    FROM core_order_items WHERE order_id <> '' GROUP BY 1 HAVING count(DISTINCT product_id) = 1
), products AS (
    SELECT product_id, count(DISTINCT order_id) AS n,
           count(DISTINCT order_id) FILTER (
               regexp_matches(lower(review_comment_message), 'quebrado|estragado|defeito|danificado|pessima qualidade')
           ) AS defects
    FROM sole JOIN core_order_reviews USING (order_id) WHERE product_id <> '' GROUP BY 1
), outcomes AS (
    SELECT *, unnest(generate_series(defects, n)) AS k
    FROM products, (SELECT sum(defects) / sum(n) AS p, count(*) AS tested FROM products) WHERE defects > 0
)
SELECT product_id, n AS reviewed_orders, defects AS defect_orders, defects / n * 100 AS defect_pct,
       p * 100 AS market_defect_pct,
       sum(exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * ln(p) + (n - k) * ln(greatest(1 - p, 1e-300))))
           AS chance,
       chance * tested < 0.05 AS is_faulty
FROM outcomes GROUP BY product_id, n, defects, p, tested
