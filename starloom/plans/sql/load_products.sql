SELECT * FROM landed_products
UNION ALL BY NAME
SELECT * FROM ({{cleaned_products}}) ANTI JOIN landed_products USING (product_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_timestamp) = 1
