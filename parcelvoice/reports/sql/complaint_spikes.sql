-- uses: regional_reviews
WITH weekly AS (
    SELECT customer_state AS state, date_trunc('week', review_answer_timestamp)::DATE AS week,
           customer_feedback_topic AS topic, sentiment_category, count(*) AS n
    FROM regional_reviews GROUP BY ALL
)
SELECT w.state AS customer_state, w.week AS week_start, w.topic AS customer_feedback_topic, w.n AS complaints,
       sum(if(b.week = w.week, b.n, 0))::BIGINT AS reviews,
       sum(if(b.week < w.week AND b.topic = w.topic, b.n, 0))::BIGINT AS base_complaints,
       sum(if(b.week < w.week, b.n, 0))::BIGINT AS base_reviews,
       complaints >= 3 AND complaints * base_reviews > 2 * base_complaints * reviews AS is_spike
FROM weekly w JOIN weekly b ON b.state = w.state AND b.week BETWEEN w.week - 56 AND w.week
WHERE w.sentiment_category = 'Negative' GROUP BY 1, 2, 3, 4
