WITH reviews AS ({{load_reviews}}), products AS ({{load_products}}), current_products AS (
    SELECT product_id, category, brand FROM ({{product_history}}) WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC) = 1
), current_reviewers AS (
    SELECT reviewer_id, reviewer_name FROM ({{reviewer_history}}) WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY reviewer_id ORDER BY valid_from DESC) = 1
)
SELECT * FROM ({{fact_rows}})
LEFT JOIN current_products USING (product_id)
LEFT JOIN current_reviewers USING (reviewer_id)
