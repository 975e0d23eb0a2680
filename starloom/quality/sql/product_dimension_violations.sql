SELECT scd_id, column_name, check_name, product_id, product_price, valid_to IS NULL AS is_current
FROM (
    SELECT *, 'product_title' AS column_name, 'not_null' AS check_name
    FROM product_versions WHERE product_title IS NULL
    UNION ALL SELECT *, 'brand', 'not_null' FROM product_versions WHERE brand IS NULL
    UNION ALL SELECT *, 'product_price', 'at_least' FROM product_versions WHERE product_price < 0
)
