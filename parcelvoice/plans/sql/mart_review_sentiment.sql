-- uses: labelled_reviews core_orders core_customers order_primary_category
WITH context AS (
    FROM core_orders LEFT JOIN core_customers USING (customer_id) LEFT JOIN order_primary_category USING (order_id)
)
SELECT review_id, order_id, review_score, review_comment_message, strlen(review_comment_message) AS comment_length,
       sentiment_category, customer_feedback_topic, coalesce(customer_city, '') AS customer_city,
       coalesce(customer_state, '') AS customer_state, coalesce(category_english, '') AS category_english
FROM labelled_reviews LEFT JOIN context USING (order_id)
