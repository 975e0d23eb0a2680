-- Fact rows for the relation `reviews`.
SELECT md5(reviewer_id || '-' || product_id || '-' || unix_review_timestamp::VARCHAR) AS review_sk,
    reviewer_id, product_id,
    CASE WHEN review_timestamp BETWEEN DATE '2000-01-01' AND DATE '2030-12-30'
        THEN review_timestamp END AS date_sk,
    review_summary, rating::DOUBLE AS rating, coalesce(sentiment, 'None') AS sentiment,
    ingestion_timestamp
FROM reviews
