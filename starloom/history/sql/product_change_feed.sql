WITH steps AS (
    SELECT delivered_at, lag(delivered_at) OVER (ORDER BY delivered_at) AS previous_export
    FROM (SELECT DISTINCT delivered_at FROM product_feed)
    QUALIFY previous_export IS NOT NULL
), products AS ({{cleaned_products}}), compared AS (
    SELECT delivered_at, product_id,
        CASE WHEN e.ingestion_timestamp IS NULL THEN 'added'
            WHEN l.ingestion_timestamp IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
        concat_ws(',',
            CASE WHEN e.first_category IS DISTINCT FROM l.first_category THEN 'first_category' END,
            CASE WHEN e.product_brand IS DISTINCT FROM l.product_brand THEN 'product_brand' END,
            CASE WHEN e.product_price IS DISTINCT FROM l.product_price THEN 'product_price' END,
            CASE WHEN e.product_title IS DISTINCT FROM l.product_title THEN 'product_title' END
        ) AS changed_columns,
        e.product_price AS old_price, l.product_price AS new_price
    FROM (SELECT * FROM products JOIN steps ON ingestion_timestamp = previous_export) e
    FULL JOIN (SELECT * FROM products JOIN steps ON ingestion_timestamp = delivered_at) l
        USING (delivered_at, product_id)
)
SELECT * REPLACE (CASE WHEN change_type = 'changed' THEN changed_columns END AS changed_columns)
FROM compared
WHERE change_type <> 'changed' OR compared.changed_columns <> ''
