-- uses: order_facts
WITH buyers AS (
    SELECT buyer_id, date_trunc('quarter', min(purchased_at))::DATE AS cohort
    FROM order_facts WHERE buyer_id <> '' GROUP BY 1
), cohorts AS (
    SELECT cohort, count(*) AS size FROM buyers GROUP BY 1
)
SELECT cohort, date_diff('quarter', cohort, purchased_at)::INT AS quarters_later,
       count(DISTINCT buyer_id) AS active_buyers, size AS cohort_buyers, active_buyers / size * 100 AS retention_pct
FROM order_facts JOIN buyers USING (buyer_id) JOIN cohorts USING (cohort) GROUP BY 1, 2, size
