WITH cells AS (
    SELECT unnest([order_item_id, price, freight_value]) AS v FROM raw_order_items
    UNION SELECT review_score FROM raw_order_reviews
    UNION SELECT unnest([payment_sequential, payment_installments, payment_value]) FROM raw_order_payments
    UNION SELECT unnest([product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
                         product_length_cm, product_height_cm, product_width_cm]) FROM raw_products
    UNION SELECT unnest([geolocation_lat, geolocation_lng]) FROM raw_geolocation
    UNION SELECT declared_monthly_revenue FROM raw_closed_deals
)
SELECT v AS raw_value,
       CASE WHEN regexp_full_match(v, '\d+') THEN try_cast(v AS HUGEINT) END AS whole,
       CASE WHEN regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(v AS DOUBLE))
            THEN try_cast(v AS DOUBLE) END AS number
FROM cells
