SELECT product_category_name, product_category_name_english FROM raw_category_translation
