-- uses: item_facts labelled_reviews
WITH baskets AS (
    SELECT order_id, count(*) AS n, count(DISTINCT seller_id) > 1 AS multi_seller FROM item_facts GROUP BY 1
), topics AS (
    SELECT order_id, bool_or(customer_feedback_topic LIKE 'Warehouse (Missing%') AS short,
           bool_or(customer_feedback_topic LIKE 'Warehouse (Wrong%') AS wrong
    FROM labelled_reviews GROUP BY 1
)
SELECT list_max([size FOR size IN [1, 2, 3, 5, 10] IF size <= n]) AS min_items, multi_seller, count(*) AS order_count,
       count(*) FILTER (short) AS shortage_orders, count(*) FILTER (wrong) AS wrong_item_orders,
       count(*) FILTER (short OR wrong) / count(*) * 100 AS warehouse_error_pct
FROM order_facts JOIN baskets USING (order_id) JOIN topics USING (order_id) WHERE is_late IS NOT NULL GROUP BY 1, 2
