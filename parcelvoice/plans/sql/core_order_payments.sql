-- uses: parsed_numbers
SELECT order_id, s.whole::SMALLINT AS payment_sequential, payment_type, i.whole::SMALLINT AS payment_installments,
       v.number AS payment_value
FROM raw_order_payments p
JOIN parsed_numbers s ON s.raw_value = p.payment_sequential AND s.whole <= 255
JOIN parsed_numbers i ON i.raw_value = p.payment_installments AND i.whole <= 255
JOIN parsed_numbers v ON v.raw_value = p.payment_value AND v.number IS NOT NULL
