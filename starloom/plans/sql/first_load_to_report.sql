WITH products AS (
    SELECT * FROM ({{cleaned_products}})
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_timestamp) = 1
)
SELECT year(review_timestamp)::INTEGER AS year_number, monthname(review_timestamp) AS month_name,
    coalesce(first_category, 'Uncategorized') AS category, avg(rating) AS avg_rating
FROM ({{cleaned_reviews}}) JOIN products USING (product_id)
WHERE copy_no = 1 AND review_timestamp BETWEEN DATE '2000-01-01' AND DATE '2030-12-30'
GROUP BY ALL
ORDER BY year_number, month_name, category
