-- Each distinct id that a product lists under a relation, with its first place in that list.
WITH parsed AS (
    SELECT product_id, {{literal_as_json}} AS lists
    FROM (SELECT product_id, related_products AS cell FROM landed_products)
), relations AS (
    SELECT product_id, unnest(json_keys(lists)) AS relation,
        json_extract(unnest(json_extract(lists, '$.*')), '$[*]') AS items
    FROM parsed
), listed AS (
    SELECT product_id, relation, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM relations
)
SELECT product_id, relation, item ->> '$' AS related_id, min(place)::INTEGER AS list_place
FROM listed
WHERE json_type(item) = 'VARCHAR'
GROUP BY ALL
