-- uses: order_facts order_primary_category
WITH scored AS (
    SELECT date_trunc('quarter', purchased_at)::DATE AS bought, review_score,
           unnest(['state', 'category', 'delivery']) AS dimension,
           unnest([customer_state, coalesce(category_english, ''),
                   CASE is_late WHEN 1 THEN 'late' WHEN 0 THEN 'on_time' ELSE 'not_completed' END]) AS segment
    FROM order_facts LEFT JOIN order_primary_category USING (order_id) WHERE review_score IS NOT NULL
), quarters AS (
    SELECT bought AS quarter, count(*) AS orders, avg(review_score) AS mean FROM scored WHERE dimension = 'state' GROUP BY 1
), compared AS (
    SELECT q.quarter, dimension, segment, p.mean,
           count(*) FILTER (bought = q.quarter) / q.orders AS share,
           avg(review_score) FILTER (bought = q.quarter) AS avg_score,
           count(*) FILTER (bought = p.quarter) / p.orders AS previous_share,
           avg(review_score) FILTER (bought = p.quarter) AS previous_score
    FROM quarters q JOIN quarters p ON p.quarter = q.quarter - INTERVAL 3 MONTH
    JOIN scored ON bought BETWEEN p.quarter AND q.quarter
    GROUP BY q.quarter, dimension, segment, p.mean, q.orders, p.orders
)
SELECT * EXCLUDE mean,
       (share - previous_share) * (list_avg([avg_score, previous_score]) - mean) AS mix_effect,
       coalesce(avg_score - previous_score, 0) * (share + previous_share) / 2 AS score_effect
FROM compared
