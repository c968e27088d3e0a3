-- uses: labelled_reviews
SELECT review_id, order_id, review_score, sentiment_category FROM labelled_reviews
