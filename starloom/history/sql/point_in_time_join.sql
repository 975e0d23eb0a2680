SELECT r.reviewer_id, r.product_id, unix_review_timestamp, p.scd_id AS product_scd_id, category,
    brand, v.scd_id AS reviewer_scd_id, v.reviewer_name
FROM landed_reviews r
LEFT JOIN product_versions p ON p.product_id = r.product_id
    AND p.valid_from <= review_timestamp AND coalesce(p.valid_to, 'infinity') > review_timestamp
LEFT JOIN reviewer_versions v ON v.reviewer_id = r.reviewer_id
    AND v.valid_from <= review_timestamp AND coalesce(v.valid_to, 'infinity') > review_timestamp
QUALIFY row_number() OVER (
    PARTITION BY r.reviewer_id, r.product_id, unix_review_timestamp
    ORDER BY p.valid_from DESC, v.valid_from DESC, v.reviewer_name NULLS LAST, v.scd_id, p.scd_id
) = 1
