WITH exports AS (
    SELECT delivered_at, row_number() OVER series AS export_no,
        lead(delivered_at) OVER series AS next_export
    FROM (SELECT DISTINCT delivered_at FROM product_feed)
    WINDOW series AS (ORDER BY delivered_at)
), sightings AS (
    SELECT *, coalesce(first_category, 'Uncategorized') AS category, product_brand AS brand
    FROM ({{cleaned_products}}) JOIN exports ON delivered_at = ingestion_timestamp
), runs AS (
    SELECT *, export_no - row_number() OVER (
        PARTITION BY product_id, product_title, category, brand ORDER BY export_no
    ) AS run
    FROM sightings
)
SELECT product_id, product_title, category, brand,
    first(product_price ORDER BY export_no) AS product_price, min(delivered_at) AS valid_from,
    last(next_export ORDER BY export_no) AS valid_to, bool_or(next_export IS NULL) AS is_current
FROM runs
GROUP BY product_id, product_title, category, brand, run
