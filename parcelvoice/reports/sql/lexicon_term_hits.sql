-- uses: labelled_reviews
WITH reviews AS (
    SELECT text, review_score, (SELECT count(*) FROM sentiment_terms WHERE contains(text, term)) AS terms_found
    FROM labelled_reviews
)
SELECT term, polarity, count(text) AS hits, count(*) FILTER (terms_found = 1) AS sole_hits,
       count(*) FILTER (if(polarity = 'Negative', review_score >= 4, review_score <= 2)) AS contradicted,
       avg(review_score) AS avg_score
FROM sentiment_terms LEFT JOIN reviews ON contains(text, term) GROUP BY 1, 2
