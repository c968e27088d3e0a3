-- uses: core_order_items core_order_payments
WITH billed AS (
    SELECT order_id, sum(round_even(price * 100, 0) + round_even(freight_value * 100, 0))::BIGINT AS billed_cents
    FROM (SELECT DISTINCT * FROM core_order_items) GROUP BY 1
), paid AS (
    SELECT order_id, sum(round_even(payment_value * 100, 0))::BIGINT AS paid_cents
    FROM (SELECT DISTINCT * FROM core_order_payments) GROUP BY 1
)
SELECT order_id, billed_cents, paid_cents, coalesce(paid_cents, 0) - coalesce(billed_cents, 0) AS gap_cents,
       CASE WHEN billed_cents IS NULL THEN 'no_items' WHEN paid_cents IS NULL THEN 'no_payment'
            WHEN gap_cents > 1 THEN 'overpaid' WHEN gap_cents < -1 THEN 'underpaid' END AS finding
FROM billed FULL JOIN paid USING (order_id)
WHERE finding IS NOT NULL
