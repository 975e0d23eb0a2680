WITH products AS (
    SELECT sales_category, product_id, sales_rank, count(*) AS volume,
        round(avg(rating), 9) AS mean_rating
    FROM ({{known_reviews}})
    WHERE rating BETWEEN 1 AND 5 AND sales_category IS NOT NULL AND sales_rank IS NOT NULL
    GROUP BY ALL
), ranks AS (
    SELECT sales_category, rank() OVER s + count(*) OVER s AS by_sales,
        rank() OVER v + count(*) OVER v AS by_volume, rank() OVER r + count(*) OVER r AS by_rating
    FROM products
    WINDOW s AS (PARTITION BY sales_category ORDER BY sales_rank),
        v AS (PARTITION BY sales_category ORDER BY volume),
        r AS (PARTITION BY sales_category ORDER BY mean_rating)
)
SELECT sales_category, count(*) AS product_count,
    round(nullif(corr(by_sales, by_volume), 'nan'::DOUBLE), 9) AS volume_correlation,
    round(nullif(corr(by_sales, by_rating), 'nan'::DOUBLE), 9) AS rating_correlation
FROM ranks
GROUP BY sales_category
