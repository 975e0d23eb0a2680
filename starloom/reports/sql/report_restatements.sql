WITH counted AS (
    SELECT report, reviewer_id, r.product_id, unix_review_timestamp, rating, ingestion_timestamp,
        date_trunc('month', review_timestamp)::DATE AS month_start, category
    FROM (
        VALUES ('old', TIMESTAMP '2024-01-01 04:00:00'), ('new', TIMESTAMP '2025-07-01 04:00:00')
    ) reports(report, moment)
    JOIN landed_reviews r ON ingestion_timestamp <= moment
    JOIN product_versions v ON v.product_id = r.product_id
        AND valid_from <= moment AND (valid_to IS NULL OR valid_to > moment)
    WHERE review_timestamp BETWEEN DATE '2000-01-01' AND DATE '2030-12-30'
    QUALIFY row_number() OVER (
        PARTITION BY report, reviewer_id, r.product_id, unix_review_timestamp
        ORDER BY valid_from DESC
    ) = 1
), compared AS (
    SELECT * EXCLUDE (report), bool_or(report = 'old') AS in_old, bool_or(report = 'new') AS in_new,
        ingestion_timestamp > TIMESTAMP '2024-01-01 04:00:00' AS is_later
    FROM counted
    GROUP BY ALL
)
SELECT month_start, category,
    count(*) FILTER (in_old) AS old_count, count(*) FILTER (in_new) AS new_count,
    avg(rating) FILTER (in_old) AS old_avg_rating, avg(rating) FILTER (in_new) AS new_avg_rating,
    count(*) FILTER (NOT in_old AND is_later) AS loaded_since,
    count(*) FILTER (NOT in_old AND NOT is_later) AS moved_in,
    count(*) FILTER (NOT in_new) AS moved_out
FROM compared
GROUP BY ALL
