-- uses: core_orders core_order_items core_order_reviews core_order_payments core_products
-- uses: core_geolocation core_mql core_closed_deals
SELECT table_name, staging_rows, core_rows, staging_rows - core_rows AS rejected_rows
FROM (VALUES
    ('customers', (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM raw_customers)),
    ('orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM core_orders)),
    ('order_items', (SELECT count(*) FROM raw_order_items), (SELECT count(*) FROM core_order_items)),
    ('order_reviews', (SELECT count(*) FROM raw_order_reviews), (SELECT count(*) FROM core_order_reviews)),
    ('order_payments', (SELECT count(*) FROM raw_order_payments), (SELECT count(*) FROM core_order_payments)),
    ('products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM core_products)),
    ('sellers', (SELECT count(*) FROM raw_sellers), (SELECT count(*) FROM raw_sellers)),
    ('geolocation', (SELECT count(*) FROM raw_geolocation), (SELECT count(*) FROM core_geolocation)),
    ('category_translation', (SELECT count(*) FROM raw_category_translation),
     (SELECT count(*) FROM raw_category_translation)),
    ('mql', (SELECT count(*) FROM raw_mql), (SELECT count(*) FROM core_mql)),
    ('closed_deals', (SELECT count(*) FROM raw_closed_deals), (SELECT count(*) FROM core_closed_deals))
) AS sizes(table_name, staging_rows, core_rows)
