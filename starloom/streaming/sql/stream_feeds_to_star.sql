WITH reviews AS (SELECT * FROM ({{cleaned_reviews}}) WHERE copy_no = 1), products AS (
    SELECT product_id, coalesce(first_category, 'Uncategorized') AS category, product_brand AS brand
    FROM ({{cleaned_products}})
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_timestamp) = 1
)
SELECT * FROM ({{fact_rows}})
LEFT JOIN products USING (product_id)
LEFT JOIN ({{latest_names}}) USING (reviewer_id)
