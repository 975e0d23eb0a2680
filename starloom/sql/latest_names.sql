-- Each reviewer of the relation `reviews` with their latest name.
SELECT reviewer_id, reviewer_name
FROM reviews
QUALIFY row_number() OVER (
    PARTITION BY reviewer_id
    ORDER BY reviewer_name IS NULL, unix_review_timestamp DESC, product_id DESC
) = 1
