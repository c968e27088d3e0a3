WITH raw_rows(table_name, width, fields) AS (
    SELECT 'customers', 1, [*COLUMNS(*)] FROM raw_customers
    UNION ALL SELECT 'orders', 1, [*COLUMNS(*)] FROM raw_orders
    UNION ALL SELECT 'order_items', 2, [*COLUMNS(*)] FROM raw_order_items
    UNION ALL SELECT 'order_reviews', 2, [*COLUMNS(*)] FROM raw_order_reviews
    UNION ALL SELECT 'order_payments', 2, [*COLUMNS(*)] FROM raw_order_payments
    UNION ALL SELECT 'products', 1, [*COLUMNS(*)] FROM raw_products
    UNION ALL SELECT 'sellers', 1, [*COLUMNS(*)] FROM raw_sellers
    UNION ALL SELECT 'category_translation', 1, [*COLUMNS(*)] FROM raw_category_translation
    UNION ALL SELECT 'mql', 1, [*COLUMNS(*)] FROM raw_mql
    UNION ALL SELECT 'closed_deals', 1, [*COLUMNS(*)] FROM raw_closed_deals
), keys AS (
    SELECT table_name, texts[:width] AS key, count(*) AS n, count(DISTINCT texts) AS versions
    FROM (SELECT *, [coalesce(field, '') FOR field IN fields] AS texts FROM raw_rows)
    GROUP BY ALL
)
SELECT table_name, sum(n)::BIGINT AS row_count, count(*) AS key_count, (sum(n) - sum(versions))::BIGINT AS copied_rows,
       count(*) FILTER (versions > 1) AS conflicting_keys, max(n) AS max_rows_per_key
FROM keys GROUP BY ALL
