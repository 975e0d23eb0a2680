WITH lines AS (
    SELECT 'reviews' AS feed, delivered_at, reviewerid IS NULL OR asin IS NULL AS rejected,
        product_id IS NOT NULL AS is_stored,
        row_number() OVER (
            PARTITION BY reviewerid, asin, coalesce(epoch_seconds, 0) ORDER BY delivered_at, line_id
        ) AS copy_no
    FROM ({{parsed_reviews}})
    LEFT JOIN landed_reviews ON reviewer_id = reviewerid AND product_id = asin
        AND unix_review_timestamp = make_timestamp(coalesce(epoch_seconds, 0) * 1000000)
    UNION ALL
    SELECT 'products', delivered_at, coalesce(asin IN ({{missing_markers}}), true),
        product_id IS NOT NULL, row_number() OVER (PARTITION BY asin ORDER BY delivered_at, line_id)
    FROM product_feed LEFT JOIN landed_products ON product_id = asin
)
SELECT feed, delivered_at, count(*) AS rows_read, count(*) FILTER (rejected) AS rows_rejected,
    count(*) FILTER (NOT rejected AND is_stored) AS rows_already_stored,
    count(*) FILTER (NOT rejected AND NOT is_stored AND copy_no > 1) AS rows_repeated,
    count(*) FILTER (NOT rejected AND NOT is_stored AND copy_no = 1) AS rows_inserted
FROM lines
GROUP BY ALL
