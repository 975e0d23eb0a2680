SELECT reviewer_id, product_id, unix_review_timestamp, category, brand,
    greatest(ingestion_timestamp, product_loaded) AS released_at,
    product_loaded > ingestion_timestamp AS waited
FROM ({{known_reviews}})
