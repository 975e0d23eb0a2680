SELECT dimension, key_value, count(*) AS review_count, min(ingestion_timestamp) AS first_loaded
FROM (
    SELECT 'product' AS dimension, product_id AS key_value, ingestion_timestamp
    FROM landed_reviews ANTI JOIN product_versions USING (product_id)
    UNION ALL
    SELECT 'reviewer', reviewer_id, ingestion_timestamp
    FROM landed_reviews ANTI JOIN reviewer_versions USING (reviewer_id)
    UNION ALL
    SELECT 'date', review_timestamp::VARCHAR, ingestion_timestamp
    FROM landed_reviews WHERE review_timestamp NOT BETWEEN DATE '2000-01-01' AND DATE '2030-12-30'
)
GROUP BY ALL
