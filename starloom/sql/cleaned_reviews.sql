-- Every feed review that has both ids, as a landing row; `copy_no` 1 is a key's first copy.
WITH keyed AS (
    SELECT *, summary AS text, coalesce(stars, 0)::DECIMAL(28, 12) * 10 AS tenths,
        make_timestamp(coalesce(epoch_seconds, 0) * 1000000) AS written_at
    FROM ({{parsed_reviews}})
    WHERE reviewerid IS NOT NULL AND asin IS NOT NULL
)
SELECT reviewerid AS reviewer_id, asin AS product_id, reviewername AS reviewer_name,
    (CASE WHEN abs(tenths % 2) = 0.5 THEN trunc(tenths) ELSE round(tenths) END * 0.1)
        ::DECIMAL(2, 1) AS rating,
    summary AS review_summary, {{keyword_label}} AS sentiment,
    written_at AS unix_review_timestamp, written_on AS review_timestamp,
    delivered_at AS ingestion_timestamp, line_id, overall, helpful,
    row_number() OVER (
        PARTITION BY reviewerid, asin, written_at ORDER BY delivered_at, line_id
    ) AS copy_no
FROM keyed
