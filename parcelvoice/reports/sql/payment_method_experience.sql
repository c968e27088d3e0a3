-- uses: order_facts core_order_payments
WITH largest AS (
    SELECT order_id, lower(payment_type) AS method, payment_installments AS instalments,
           sum(payment_value) OVER (PARTITION BY order_id) AS paid
    FROM (SELECT DISTINCT * FROM core_order_payments)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY payment_value DESC, method, instalments) = 1
)
SELECT method AS payment_type,
       CASE WHEN instalments < 2 THEN 0 WHEN instalments < 6 THEN 2 WHEN instalments < 12 THEN 6 ELSE 12 END
           AS min_installments,
       count(*) AS order_count, avg(paid) AS avg_paid, avg((order_status = 'canceled')::INT) * 100 AS canceled_pct,
       avg(is_late) * 100 AS late_pct, avg(review_score) AS avg_score
FROM order_facts JOIN largest USING (order_id) GROUP BY 1, 2
