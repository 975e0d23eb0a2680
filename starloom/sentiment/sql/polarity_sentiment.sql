WITH texts AS (SELECT review_summary AS text FROM landed_reviews)
SELECT reviewer_id, product_id, unix_review_timestamp, matched_words, polarity, scored.sentiment
FROM landed_reviews LEFT JOIN ({{text_polarities}}) scored ON text = review_summary
