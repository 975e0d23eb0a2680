WITH products AS (SELECT * FROM landed_products)
SELECT * FROM ({{product_history}})
