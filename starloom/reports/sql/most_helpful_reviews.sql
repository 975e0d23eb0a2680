WITH parsed AS (
    SELECT *, regexp_extract(helpful, '^\[ *(\d{1,9}) *, *(\d{1,9}) *\]$', ['yes', 'n']) AS votes
    FROM ({{cleaned_reviews}}) WHERE copy_no = 1
), voted AS (
    SELECT *, try_cast(votes.yes AS INTEGER) AS helpful_votes,
        try_cast(votes.n AS INTEGER) AS total_votes
    FROM parsed
)
SELECT product_id,
    (row_number() OVER (
        PARTITION BY product_id ORDER BY helpful_votes DESC, total_votes, line_id
    ))::INTEGER AS rank_no,
    line_id, reviewer_id, helpful_votes, total_votes, review_summary
FROM voted
WHERE helpful_votes BETWEEN 1 AND total_votes
QUALIFY rank_no <= 3
