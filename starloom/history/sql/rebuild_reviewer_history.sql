WITH instants AS (
    SELECT reviewer_id, unix_review_timestamp AS instant, count(*) AS reviews,
        arg_max(reviewer_name, product_id) AS signed
    FROM landed_reviews WHERE reviewer_name IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY reviewer_id ORDER BY instant)
        - row_number() OVER (PARTITION BY reviewer_id, signed ORDER BY instant) AS run
    FROM instants
)
SELECT reviewer_id, (row_number() OVER in_time)::INTEGER AS version_no, signed AS reviewer_name,
    min(instant) AS valid_from, lead(min(instant)) OVER in_time AS valid_to,
    sum(reviews)::BIGINT AS review_count
FROM runs
GROUP BY reviewer_id, signed, run
WINDOW in_time AS (PARTITION BY reviewer_id ORDER BY min(instant))
