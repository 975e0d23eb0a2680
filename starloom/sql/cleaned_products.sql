-- The first record of each product in each delivery, as a landing row.
WITH firsts AS (
    SELECT *, json_extract(rank_json, '$.*')[1] AS rank_value
    FROM ({{parsed_products}})
    QUALIFY row_number() OVER (PARTITION BY asin, delivered_at ORDER BY line_id) = 1
)
SELECT asin AS product_id, metadataid AS metadata_id, imurl AS image_url,
    json_keys(rank_json)[1] AS sales_category,
    CASE WHEN json_type(rank_value) <> 'VARCHAR'
        OR regexp_full_match(rank_value ->> '$', '\s*[+-]?\d+\s*')
        THEN try_cast(trunc(try_cast(rank_value ->> '$' AS DOUBLE)) AS INTEGER) END AS sales_rank,
    CASE
        WHEN json_type(category_json, '$[0]') = 'VARCHAR' THEN nullif(category_json ->> '$[0]', '')
        WHEN json_type(category_json, '$[0][0]') = 'VARCHAR' THEN category_json ->> '$[0][0]'
    END AS first_category,
    title AS product_title, description AS product_description, amount AS product_price,
    related AS related_products, brand AS product_brand, delivered_at AS ingestion_timestamp
FROM firsts
