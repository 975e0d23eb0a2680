WITH labelled AS (
    SELECT *, {{keyword_label}} AS label FROM (SELECT *, review_summary AS text FROM landed_reviews)
)
SELECT reviewer_id, product_id, unix_review_timestamp, coalesce(sentiment, label) AS sentiment,
    labelled.sentiment IS NULL AND label IS NOT NULL AS repaired
FROM labelled
