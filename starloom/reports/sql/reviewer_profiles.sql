WITH favourites AS (
    SELECT reviewer_id, category AS top_category
    FROM ({{known_reviews}})
    GROUP BY reviewer_id, category
    QUALIFY row_number() OVER (PARTITION BY reviewer_id ORDER BY count(*) DESC, category) = 1
)
SELECT reviewer_id, count(*) AS review_count, count(DISTINCT product_id) AS product_count,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating,
    count(*) FILTER (sentiment = 'Negative') AS negative_count,
    min(date_sk) AS first_date, max(date_sk) AS last_date, top_category
FROM ({{build_review_fact}}) LEFT JOIN favourites USING (reviewer_id)
GROUP BY reviewer_id, top_category
