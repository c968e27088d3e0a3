WITH
    customers AS (FROM raw_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
    orders AS (FROM raw_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
    order_items AS (FROM raw_order_items UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
    order_reviews AS (FROM raw_order_reviews UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
    order_payments AS (FROM raw_order_payments UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
    products AS (FROM raw_products UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
    sellers AS (FROM raw_sellers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
    geolocation AS (FROM raw_geolocation UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
    translation AS (FROM raw_category_translation UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
    mql AS (FROM raw_mql UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
    closed_deals AS (FROM raw_closed_deals UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT 'customers' AS table_name, * FROM customers
UNION ALL SELECT 'orders', * FROM orders
UNION ALL SELECT 'order_items', * FROM order_items
UNION ALL SELECT 'order_reviews', * FROM order_reviews
UNION ALL SELECT 'order_payments', * FROM order_payments
UNION ALL SELECT 'products', * FROM products
UNION ALL SELECT 'sellers', * FROM sellers
UNION ALL SELECT 'geolocation', * FROM geolocation
UNION ALL SELECT 'category_translation', * FROM translation
UNION ALL SELECT 'mql', * FROM mql
UNION ALL SELECT 'closed_deals', * FROM closed_deals
