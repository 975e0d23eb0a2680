SELECT reviewer_id, product_id, unix_review_timestamp, r.rating::DOUBLE AS rating,
    count(*) OVER earlier AS prior_count, avg(r.rating) OVER earlier AS prior_avg,
    avg(r.rating) OVER recent AS recent_avg
FROM landed_reviews r
WHERE r.rating BETWEEN 1 AND 5
WINDOW earlier AS (
    PARTITION BY product_id ORDER BY unix_review_timestamp
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
), recent AS (
    PARTITION BY product_id ORDER BY unix_review_timestamp
    RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
