-- uses: mart_review_sentiment
SELECT category_english,
       (row_number() OVER (PARTITION BY category_english ORDER BY count(*) DESC, customer_feedback_topic))::INT
           AS topic_rank,
       customer_feedback_topic, count(*) AS complaints,
       count(*) / sum(count(*)) OVER (PARTITION BY category_english) * 100 AS share_pct,
       share_pct / 100 / (sum(count(*)) OVER (PARTITION BY customer_feedback_topic) / sum(count(*)) OVER ()) AS lift
FROM mart_review_sentiment WHERE sentiment_category = 'Negative'
GROUP BY category_english, customer_feedback_topic QUALIFY topic_rank <= 3
