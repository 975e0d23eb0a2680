WITH rated AS (
    SELECT *, avg(rating) OVER (PARTITION BY category) AS category_mean
    FROM ({{known_reviews}}) WHERE rating BETWEEN 1 AND 5
), scored AS (
    SELECT category, product_id, count(*) AS review_count, avg(rating) AS avg_rating,
        (sum(rating) + 10 * any_value(category_mean)) / (count(*) + 10) AS score
    FROM rated GROUP BY category, product_id
)
SELECT category,
    (row_number() OVER (PARTITION BY category ORDER BY round(score, 9) DESC, product_id))::INTEGER
        AS rank_no,
    * EXCLUDE (category)
FROM scored
QUALIFY rank_no <= 10
