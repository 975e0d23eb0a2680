WITH products AS (
    SELECT asin AS product_id, category_json
    FROM ({{parsed_products}})
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY delivered_at, line_id) = 1
), paths AS (
    SELECT product_id, unnest(CASE WHEN json_type(category_json, '$[0]') = 'VARCHAR'
        THEN [category_json] ELSE json_extract(category_json, '$[*]') END) AS path
    FROM products
), named AS (
    SELECT product_id, list_transform(
        json_extract(path, '$[*]'),
        lambda item: CASE WHEN json_type(item) = 'VARCHAR' THEN item ->> '$' ELSE '' END
    ) AS names
    FROM paths
), nodes AS (
    SELECT DISTINCT product_id, array_to_string(names[:depth], ' > ') AS category_path, depth
    FROM (SELECT *, generate_subscripts(names, 1)::INTEGER AS depth FROM named)
    WHERE NOT list_contains(names[:depth], '')
)
SELECT category_path, depth, count(DISTINCT product_id) AS product_count,
    count(reviewer_id) AS review_count, count(DISTINCT reviewer_id) AS reviewer_count,
    avg(rating) AS avg_rating
FROM nodes LEFT JOIN landed_reviews USING (product_id)
GROUP BY ALL
