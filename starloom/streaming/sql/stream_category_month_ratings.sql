SELECT date_trunc('month', review_timestamp)::DATE AS month_start,
    coalesce(first_category, 'Uncategorized') AS category, count(*) AS review_count,
    avg(rating) AS avg_rating
FROM ({{cleaned_reviews}}) JOIN landed_products USING (product_id)
WHERE copy_no = 1 AND review_timestamp BETWEEN DATE '2000-01-01' AND DATE '2030-12-30'
GROUP BY ALL
