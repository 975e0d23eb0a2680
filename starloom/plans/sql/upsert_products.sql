WITH delivered AS (
    SELECT * FROM ({{cleaned_products}})
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_timestamp DESC) = 1
)
SELECT * FROM landed_products ANTI JOIN delivered USING (product_id)
UNION ALL BY NAME
SELECT * FROM delivered
