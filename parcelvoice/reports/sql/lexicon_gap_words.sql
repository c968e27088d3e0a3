-- uses: labelled_reviews
WITH mentions AS (
    SELECT review_score,
           unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(review_comment_message)), '\pL+'))) AS word
    FROM (SELECT DISTINCT * FROM labelled_reviews)
    WHERE NOT EXISTS (FROM sentiment_terms WHERE polarity = 'Negative' AND contains(text, term))
), counts AS (
    SELECT word, count(*) FILTER (review_score IN (1, 2)) AS low_reviews,
           count(*) FILTER (review_score IN (4, 5)) AS high_reviews, (low_reviews + 1) / (high_reviews + 1) AS ratio
    FROM mentions WHERE length(word) >= 3 GROUP BY 1 HAVING low_reviews >= 3
)
SELECT word, (row_number() OVER (ORDER BY ratio DESC, low_reviews DESC, word))::INT AS word_rank,
       low_reviews, high_reviews, ratio
FROM counts QUALIFY word_rank <= 100
