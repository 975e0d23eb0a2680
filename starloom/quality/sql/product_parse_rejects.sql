SELECT line_id, column_name, asin AS product_id, raw_value
FROM (
    SELECT *, unnest(['salesrank', 'categories', 'price']) AS column_name,
        unnest([salesrank, categories, price]) AS raw_value,
        unnest([rank_json IS NULL, category_json IS NULL, amount IS NULL]) AS unreadable
    FROM ({{parsed_products}})
)
WHERE raw_value IS NOT NULL AND unreadable
