-- uses: item_facts
WITH sales AS (
    SELECT DISTINCT order_id, seller_id, purchased_at
    FROM item_facts JOIN order_facts USING (order_id) WHERE seller_id <> ''
), rated AS (
    SELECT DISTINCT *, review_answer_timestamp AS t FROM core_order_reviews WHERE review_score BETWEEN 1 AND 5
), market AS (
    SELECT DISTINCT t, avg(review_score) OVER (ORDER BY t) AS prior FROM rated
), own AS (
    SELECT DISTINCT seller_id, t, count(*) OVER w AS n, sum(review_score) OVER w AS total
    FROM rated JOIN sales USING (order_id) WINDOW w AS (PARTITION BY seller_id ORDER BY t)
)
SELECT order_id, s.seller_id, purchased_at, coalesce(n, 0) AS prior_reviews,
       (coalesce(total, 0) + 15 * prior) / (prior_reviews + 15) AS rating_then
FROM sales s
ASOF LEFT JOIN own ON own.seller_id = s.seller_id AND purchased_at > own.t
ASOF LEFT JOIN market ON purchased_at > market.t
