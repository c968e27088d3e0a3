-- uses: normalize_timestamps parsed_numbers
SELECT review_id, order_id, s.whole::SMALLINT AS review_score,
       nullif(r.review_comment_title, '') AS review_comment_title,
       nullif(r.review_comment_message, '') AS review_comment_message,
       c.parsed_at AS review_creation_date, a.parsed_at AS review_answer_timestamp
FROM raw_order_reviews r
JOIN parsed_numbers s ON s.raw_value = r.review_score AND s.whole <= 255
JOIN normalize_timestamps c ON c.raw_value = r.review_creation_date AND c.parsed_at IS NOT NULL
JOIN normalize_timestamps a ON a.raw_value = r.review_answer_timestamp AND a.parsed_at IS NOT NULL
