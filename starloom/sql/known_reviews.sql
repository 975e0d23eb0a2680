-- Landed reviews of landed products, with the product's attributes.
SELECT r.*, coalesce(first_category, 'Uncategorized') AS category, product_brand AS brand,
    product_price, sales_category, sales_rank, p.ingestion_timestamp AS product_loaded
FROM landed_reviews r JOIN landed_products p USING (product_id)
