WITH links AS ({{listed_links}})
SELECT l.*, l.related_id IN (SELECT product_id FROM landed_products) AS is_known,
    back.product_id IS NOT NULL AS is_mutual
FROM links l
LEFT JOIN links back ON back.product_id = l.related_id AND back.related_id = l.product_id
    AND back.relation = l.relation
