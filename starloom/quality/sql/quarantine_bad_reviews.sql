SELECT reviewer_id, product_id, unix_review_timestamp, rating, sentiment, concat_ws(',',
    CASE WHEN review_timestamp IS NULL
        OR review_timestamp NOT BETWEEN DATE '2000-01-01' AND DATE '2030-12-30' THEN 'date' END,
    CASE WHEN NOT regexp_full_match(product_id, '[A-Z0-9]{10}') THEN 'id_format' END,
    CASE WHEN p.ingestion_timestamp IS NULL THEN 'orphan' END,
    CASE WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating' END,
    CASE WHEN sentiment NOT IN ('Positive', 'Negative', 'Neutral', 'None') THEN 'sentiment' END
) AS reasons
FROM landed_reviews LEFT JOIN landed_products p USING (product_id)
WHERE reasons <> ''
