SELECT reviewer_id, product_id, unix_review_timestamp, review_timestamp,
    CASE
        WHEN unix_review_timestamp = TIMESTAMP '1970-01-01' THEN 'no_instant'
        WHEN review_timestamp IS NULL THEN 'no_date'
        WHEN last_day(review_timestamp) <> last_day(unix_review_timestamp) THEN 'other_month'
        WHEN review_timestamp <> unix_review_timestamp::DATE THEN 'other_day'
    END AS problem,
    (review_timestamp - nullif(unix_review_timestamp, TIMESTAMP '1970-01-01')::DATE)::INTEGER
        AS days_apart
FROM landed_reviews
WHERE problem IS NOT NULL
