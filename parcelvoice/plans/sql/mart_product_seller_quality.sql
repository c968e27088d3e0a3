-- uses: seller_scorecard core_products core_category_translation
SELECT order_id, product_id, seller_id, coalesce(review_score, 0)::SMALLINT AS review_score,
       coalesce(product_category_name_english, '') AS product_category, product_photos_qty, product_weight_g,
       product_description_lenght AS product_description_length, seller_scorecard.* EXCLUDE (seller_id)
FROM core_order_items
JOIN seller_scorecard USING (seller_id)
LEFT JOIN core_order_reviews USING (order_id)
LEFT JOIN core_products USING (product_id)
LEFT JOIN core_category_translation USING (product_category_name)
