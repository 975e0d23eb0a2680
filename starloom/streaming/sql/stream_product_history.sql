WITH sightings AS (
    SELECT product_id, product_title, coalesce(first_category, 'Uncategorized') AS category,
        product_brand AS brand, product_price, ingestion_timestamp AS valid_from,
        [product_title, category, brand] AS tracked
    FROM ({{cleaned_products}})
), held AS (
    SELECT *, [product_title, category, brand] AS tracked, true AS was_stored FROM product_versions
), compared AS (
    SELECT *, lag(tracked) OVER (PARTITION BY product_id ORDER BY valid_from) AS previous
    FROM sightings
), versions AS (
    SELECT * FROM held
    UNION ALL BY NAME
    SELECT *, false AS was_stored FROM compared c
    WHERE tracked IS DISTINCT FROM previous AND NOT (previous IS NULL AND EXISTS (
        SELECT 1 FROM held h
        WHERE h.product_id = c.product_id AND h.valid_to IS NULL
            AND h.tracked IS NOT DISTINCT FROM c.tracked
    ))
), ended AS (
    SELECT product_id, product_title, category, brand, product_price, valid_from,
        coalesce(valid_to, (
            SELECT min(s.valid_from) FROM sightings s
            WHERE s.product_id = v.product_id AND s.tracked IS DISTINCT FROM v.tracked
                AND (v.was_stored OR s.valid_from > v.valid_from)
        )) AS valid_to
    FROM versions v
)
SELECT *, valid_to IS NULL AS is_current FROM ended
