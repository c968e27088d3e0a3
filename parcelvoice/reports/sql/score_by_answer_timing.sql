-- uses: order_facts core_order_reviews
WITH answers AS (
    SELECT r.*, delivered_at, promised_at,
           CASE WHEN order_status IN ('canceled', 'unavailable') THEN 'called_off'
                WHEN order_status = 'delivered' AND delivered_at IS NULL THEN 'delivery_time_unknown' END AS fate,
           if(delivered_at > promised_at, 'arrived_late', 'arrived_on_time') AS arrival
    FROM (SELECT DISTINCT * FROM core_order_reviews WHERE review_score BETWEEN 1 AND 5) r
    JOIN order_facts USING (order_id)
)
SELECT CASE WHEN fate IS NOT NULL THEN fate WHEN delivered_at <= review_creation_date THEN arrival
            WHEN review_creation_date > promised_at THEN 'waiting_overdue' ELSE 'waiting_not_due' END AS when_asked,
       CASE WHEN fate IS NOT NULL THEN fate WHEN delivered_at <= review_answer_timestamp THEN arrival
            WHEN review_answer_timestamp > promised_at THEN 'waiting_overdue' ELSE 'waiting_not_due' END
           AS when_answered,
       count(*) AS review_count, avg(review_score) AS avg_score,
       count(*) FILTER (review_score <= 2) AS low_scores, low_scores / review_count * 100 AS low_score_pct,
       count(*) FILTER (regexp_matches(review_comment_message, '[nN][aAã](?i:o (recebi|veio|chegou))'))
           AS not_received_complaints
FROM answers GROUP BY 1, 2
