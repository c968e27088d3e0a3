-- uses: mart_review_sentiment
SELECT customer_state, category_english, customer_feedback_topic, count(*) AS review_rows,
       count(DISTINCT order_id) AS order_count, avg(review_score) AS avg_score,
       avg((sentiment_category = 'Negative')::INT) * 100 AS negative_pct,
       avg((sentiment_category = 'Positive')::INT) * 100 AS positive_pct, avg(comment_length) AS avg_comment_length
FROM mart_review_sentiment
GROUP BY CUBE (customer_state, category_english, customer_feedback_topic) HAVING count(*) > 0
