-- uses: normalize_timestamps parsed_numbers
SELECT order_id, n.whole::SMALLINT AS order_item_id, product_id, seller_id, t.parsed_at AS shipping_limit_date,
       p.number AS price, f.number AS freight_value
FROM raw_order_items i
JOIN parsed_numbers n ON n.raw_value = i.order_item_id AND n.whole <= 255
JOIN normalize_timestamps t ON t.raw_value = i.shipping_limit_date AND t.parsed_at IS NOT NULL
JOIN parsed_numbers p ON p.raw_value = i.price AND p.number IS NOT NULL
JOIN parsed_numbers f ON f.raw_value = i.freight_value AND f.number IS NOT NULL
