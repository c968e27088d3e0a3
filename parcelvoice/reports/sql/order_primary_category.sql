-- uses: core_order_items core_products core_category_translation
SELECT order_id, coalesce(product_category_name_english, '') AS category_english
FROM core_order_items
LEFT JOIN core_products USING (product_id)
LEFT JOIN core_category_translation USING (product_category_name)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_item_id, category_english) = 1
