-- uses: labelled_reviews
SELECT review_id, order_id, sentiment_category, customer_feedback_topic FROM labelled_reviews
