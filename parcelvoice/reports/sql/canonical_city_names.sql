WITH spellings AS (
    SELECT customer_state, customer_city, count(*) AS row_count,
           [trim(lower(strip_accents(name)), ' ') FOR name IN [customer_state, customer_city]] AS place
    FROM raw_customers GROUP BY 1, 2
)
SELECT customer_state, customer_city, row_count,
       first(customer_state) OVER w AS canonical_state, first(customer_city) OVER w AS canonical_city
FROM spellings
WINDOW w AS (PARTITION BY place ORDER BY row_count DESC, customer_state, customer_city)
