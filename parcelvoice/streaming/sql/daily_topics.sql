-- uses: regional_reviews
SELECT review_answer_timestamp::DATE AS day, customer_state, customer_feedback_topic, count(*) AS review_count,
       avg(review_score) AS avg_score
FROM regional_reviews GROUP BY ALL
