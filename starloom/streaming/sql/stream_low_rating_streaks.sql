WITH looking_back AS (
    SELECT *, lag(ingestion_timestamp, 2) OVER arrivals AS started_at,
        rating <= 2 AND lag(rating, 1) OVER arrivals <= 2 AND lag(rating, 2) OVER arrivals <= 2
            AND lag(rating, 3, 5) OVER arrivals > 2 AS is_third,
        row_number() OVER arrivals AS place
    FROM landed_reviews
    WHERE rating BETWEEN 1 AND 5
    WINDOW arrivals AS (
        PARTITION BY product_id ORDER BY ingestion_timestamp, unix_review_timestamp, reviewer_id
    )
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY place) AS alert_no,
    reviewer_id, unix_review_timestamp, started_at, ingestion_timestamp AS alerted_at
FROM looking_back
WHERE is_third
