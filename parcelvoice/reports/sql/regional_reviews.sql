-- uses: labelled_reviews order_facts
SELECT r.*, coalesce(customer_state, '') AS customer_state
FROM (SELECT DISTINCT * FROM labelled_reviews) r LEFT JOIN order_facts USING (order_id)
