WITH priced AS (
    SELECT product_id, coalesce(first_category, 'Uncategorized') AS category, product_price
    FROM landed_products WHERE isfinite(product_price) AND product_price >= 0
), banded AS (
    SELECT *, 1 + 4 * (rank() OVER (PARTITION BY category ORDER BY product_price) - 1)
        // count(*) OVER (PARTITION BY category) AS band
    FROM priced
)
SELECT category, band::INTEGER AS price_band, count(DISTINCT banded.product_id) AS product_count,
    min(product_price) AS min_price, max(product_price) AS max_price,
    count(rating) AS review_count, avg(rating) AS avg_rating
FROM banded
LEFT JOIN landed_reviews r ON r.product_id = banded.product_id AND rating BETWEEN 1 AND 5
GROUP BY category, band
