WITH RECURSIVE links AS (
    SELECT product_id, related_id FROM ({{related_product_links}})
    WHERE relation = 'bought_together' AND is_known
), edges AS (
    SELECT * FROM (SELECT * FROM links UNION SELECT related_id, product_id FROM links)
), reached AS (
    SELECT product_id, product_id AS origin FROM landed_products
    UNION
    SELECT related_id, origin FROM reached JOIN edges USING (product_id) WHERE origin < related_id
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY product_id
