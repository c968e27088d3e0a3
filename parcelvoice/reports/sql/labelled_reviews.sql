-- uses: core_order_reviews sentiment_terms topic_terms
WITH lowered AS (
    SELECT *, translate(coalesce(review_comment_message, ''),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM core_order_reviews
), polar AS (
    SELECT *, coalesce(
        (SELECT min(polarity) FROM sentiment_terms WHERE contains(text, term)),
        ['Negative', 'Neutral', 'Positive'][sign(review_score - 3) + 2]) AS sentiment_category
    FROM lowered
)
SELECT *, (SELECT arg_min(label, precedence) FROM topic_terms
           WHERE sentiment = sentiment_category AND contains(text, term)) AS customer_feedback_topic
FROM polar
