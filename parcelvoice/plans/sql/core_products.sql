WITH checked AS (
    SELECT *, list_zip(
        [product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
         product_length_cm, product_height_cm, product_width_cm],
        [65535, 65535, 255, 4294967295, 255, 255, 255]) AS measures
    FROM raw_products
)
SELECT product_id, nullif(product_category_name, '') AS product_category_name,
       try_cast(product_name_lenght AS INT) AS product_name_lenght,
       try_cast(product_description_lenght AS INT) AS product_description_lenght,
       try_cast(product_photos_qty AS SMALLINT) AS product_photos_qty,
       try_cast(product_weight_g AS BIGINT) AS product_weight_g,
       try_cast(product_length_cm AS SMALLINT) AS product_length_cm,
       try_cast(product_height_cm AS SMALLINT) AS product_height_cm,
       try_cast(product_width_cm AS SMALLINT) AS product_width_cm
FROM checked
WHERE list_bool_and([coalesce(m[1], '') = ''
                     OR (regexp_full_match(m[1], '\d+') AND coalesce(try_cast(m[1] AS HUGEINT) <= m[2], false))
                     FOR m IN measures])
