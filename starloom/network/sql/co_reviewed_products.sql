WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size
    FROM (SELECT DISTINCT product_id, reviewer_id FROM landed_reviews)
), pairs AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS shared_reviewers,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b USING (reviewer_id)
    WHERE a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.size, b.size
    HAVING count(*) >= 2
)
SELECT product_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_id))::INTEGER
        AS rank_no,
    other_id, shared_reviewers, similarity
FROM pairs
QUALIFY rank_no <= 10
