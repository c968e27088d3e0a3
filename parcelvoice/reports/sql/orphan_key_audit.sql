-- uses: staging_cells
WITH links(child_table, child_column, parent_table, parent_column) AS (VALUES
    ('orders', 'customer_id', 'customers', 'customer_id'),
    ('order_items', 'order_id', 'orders', 'order_id'),
    ('order_reviews', 'order_id', 'orders', 'order_id'),
    ('order_payments', 'order_id', 'orders', 'order_id'),
    ('order_items', 'product_id', 'products', 'product_id'),
    ('order_items', 'seller_id', 'sellers', 'seller_id'),
    ('closed_deals', 'seller_id', 'sellers', 'seller_id'),
    ('closed_deals', 'mql_id', 'mql', 'mql_id'),
    ('products', 'product_category_name', 'category_translation', 'product_category_name'),
    ('customers', 'customer_zip_code_prefix', 'geolocation', 'geolocation_zip_code_prefix'),
    ('sellers', 'seller_zip_code_prefix', 'geolocation', 'geolocation_zip_code_prefix')
), children AS (
    SELECT child_table, parent_table, coalesce(c.value, '') AS key, c.value <> '' AND p.value IS NULL AS is_orphan
    FROM links
    JOIN staging_cells c ON c.table_name = child_table AND c.column_name = child_column
    LEFT JOIN (SELECT DISTINCT * FROM staging_cells) p
        ON p.table_name = parent_table AND p.column_name = parent_column AND p.value = c.value
)
SELECT child_table, parent_table, count(*) AS child_rows, count(*) FILTER (key = '') AS missing_rows,
       count(*) FILTER (is_orphan) AS orphan_rows, count(DISTINCT key) FILTER (is_orphan) AS orphan_keys
FROM children GROUP BY ALL
