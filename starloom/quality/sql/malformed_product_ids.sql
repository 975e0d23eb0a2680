SELECT table_name, product_id, count(*) AS row_count, length(product_id)::INTEGER AS id_length
FROM (
    SELECT 'landed_reviews' AS table_name, product_id FROM landed_reviews
    UNION ALL SELECT 'landed_products', product_id FROM landed_products
    UNION ALL SELECT 'product_versions', product_id FROM product_versions
)
WHERE NOT regexp_full_match(product_id, '[A-Z0-9]{10}')
GROUP BY table_name, product_id
