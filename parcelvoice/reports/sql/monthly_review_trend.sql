-- uses: labelled_reviews
WITH rated AS (
    SELECT DISTINCT *, date_trunc('month', review_creation_date)::DATE AS m
    FROM labelled_reviews WHERE review_score BETWEEN 1 AND 5
), months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS month FROM rated)
SELECT month, (SELECT count(*) FROM rated WHERE m = month) AS review_count,
       (SELECT avg(review_score) FROM rated WHERE m = month) AS avg_score,
       (SELECT avg((sentiment_category = 'Negative')::INT) * 100 FROM rated WHERE m = month) AS negative_pct,
       (SELECT avg(review_score) FROM rated WHERE m BETWEEN month - INTERVAL 2 MONTH AND month) AS rolling_score,
       (SELECT avg(review_score) FROM rated WHERE m = month - INTERVAL 1 YEAR) AS year_ago_score
FROM months
