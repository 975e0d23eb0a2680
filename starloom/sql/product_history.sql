-- The product history after a snapshot of the relation `products`.
WITH source AS (
    SELECT product_id, product_title, coalesce(first_category, 'Uncategorized') AS category,
        product_brand AS brand, product_price
    FROM products
), confirmed AS (
    SELECT v.* FROM product_versions v JOIN source s USING (product_id)
    WHERE valid_to IS NULL AND v.product_title IS NOT DISTINCT FROM s.product_title
        AND v.category = s.category AND v.brand IS NOT DISTINCT FROM s.brand
)
SELECT *, valid_to IS NULL AS is_current FROM (
    SELECT * FROM confirmed
    UNION ALL
    SELECT * REPLACE (coalesce(valid_to, TIMESTAMP '2025-07-01 04:00:00') AS valid_to)
    FROM product_versions ANTI JOIN confirmed USING (scd_id)
    UNION ALL
    SELECT md5(product_id || '|2025-07-01 04:00:00'), *,
        TIMESTAMP '2025-07-01 04:00:00', NULL, TIMESTAMP '2025-07-01 04:00:00'
    FROM source ANTI JOIN confirmed USING (product_id)
)
