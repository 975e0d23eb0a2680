WITH counted AS (
    SELECT reviewer_id, product_id, unix_review_timestamp,
        (SELECT count(*) FROM product_versions v WHERE v.product_id = r.product_id
            AND review_timestamp BETWEEN valid_from AND coalesce(valid_to, '9999-12-31')
        ) AS product_matches,
        (SELECT count(*) FROM reviewer_versions v WHERE v.reviewer_id = r.reviewer_id
            AND review_timestamp BETWEEN valid_from AND coalesce(valid_to, '9999-12-31')
        ) AS reviewer_matches
    FROM landed_reviews r
)
SELECT *, greatest(product_matches, 1) * greatest(reviewer_matches, 1) AS fact_rows
FROM counted
WHERE fact_rows > 1
