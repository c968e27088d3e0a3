-- uses: staging_cells normalize_timestamps parsed_numbers
WITH cells AS (
    SELECT table_name, column_name, coalesce(value, '') AS v, t.parsed_at, n.whole, n.number,
           regexp_matches(column_name, '_(date|timestamp|at)$') AS is_time,
           column_name IN ('price', 'freight_value', 'payment_value', 'geolocation_lat', 'geolocation_lng',
                           'declared_monthly_revenue') AS is_decimal,
           CASE WHEN column_name LIKE '%lenght' THEN 65535
                WHEN column_name = 'product_weight_g' THEN 4294967295
                WHEN column_name LIKE '%cm' OR column_name IN ('order_item_id', 'review_score', 'payment_sequential',
                                                               'payment_installments', 'product_photos_qty') THEN 255
           END AS maximum,
           table_name IN ('products', 'mql', 'closed_deals')
               OR regexp_matches(column_name, '^order_(approved|delivered)') AS is_optional
    FROM staging_cells
    LEFT JOIN normalize_timestamps t ON t.raw_value = value
    LEFT JOIN parsed_numbers n ON n.raw_value = value
)
SELECT table_name, column_name, v AS raw_value,
       CASE WHEN v = '' THEN 'missing'
            WHEN maximum IS NOT NULL AND regexp_full_match(v, '\d+') THEN 'too_large'
            ELSE 'unreadable' END AS reason,
       count(*) AS cell_count
FROM cells
WHERE NOT (is_optional AND v = '')
  AND (is_time AND parsed_at IS NULL OR is_decimal AND number IS NULL
       OR maximum IS NOT NULL AND coalesce(whole > maximum, true))
GROUP BY ALL
