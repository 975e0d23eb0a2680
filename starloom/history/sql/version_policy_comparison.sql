WITH pairs AS (
    SELECT f.*, category, valid_from, valid_to,
        valid_from <= date_sk AND coalesce(valid_to, 'infinity') > date_sk AS covers,
        min(valid_from) OVER (PARTITION BY product_id) AS earliest
    FROM ({{build_review_fact}}) f JOIN product_versions USING (product_id)
    WHERE date_sk IS NOT NULL
), candidates AS (
    SELECT 'all' AS policy, * FROM pairs
    UNION ALL SELECT 'current', * FROM pairs WHERE valid_to IS NULL
    UNION ALL SELECT 'as_of', * FROM pairs WHERE covers
    UNION ALL
    SELECT 'backdated', * FROM pairs WHERE covers OR (date_sk < earliest AND valid_from = earliest)
), chosen AS (
    SELECT * FROM candidates
    QUALIFY policy = 'all'
        OR row_number() OVER (PARTITION BY policy, review_sk ORDER BY valid_from DESC) = 1
)
SELECT policy, date_trunc('month', date_sk)::DATE AS month_start, category,
    count(*) AS review_count, avg(rating) AS avg_rating
FROM chosen
GROUP BY ALL
