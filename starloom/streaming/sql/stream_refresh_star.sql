WITH reviews AS (SELECT * FROM landed_reviews), products AS (
    SELECT product_id, coalesce(first_category, 'Uncategorized') AS category, product_brand AS brand
    FROM landed_products
)
SELECT * FROM ({{fact_rows}})
LEFT JOIN ({{latest_names}}) USING (reviewer_id)
LEFT JOIN products USING (product_id)
