-- uses: order_facts zip_centres core_order_items core_products core_category_translation
WITH sellers AS (
    FROM raw_sellers
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY seller_state, seller_zip_code_prefix) = 1
), categories AS (
    SELECT product_id, min(product_category_name_english) AS english
    FROM core_products JOIN core_category_translation USING (product_category_name)
    WHERE product_category_name_english <> '' GROUP BY 1
)
SELECT i.*, coalesce(seller_state, '') AS seller_state, coalesce(seller_zip_code_prefix, '') AS seller_zip,
       coalesce(english, '') AS category, coalesce(handed_at > shipping_limit_date, false)::INT AS shipped_late,
       2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2)) AS distance_km
FROM (SELECT DISTINCT * FROM core_order_items) i
JOIN order_facts USING (order_id)
LEFT JOIN sellers USING (seller_id)
LEFT JOIN categories USING (product_id)
LEFT JOIN zip_centres a ON a.zip_prefix = seller_zip_code_prefix
LEFT JOIN zip_centres b ON b.zip_prefix = customer_zip
