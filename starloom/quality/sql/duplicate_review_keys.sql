SELECT reviewer_id, product_id, unix_review_timestamp, count(*) AS copies,
    count(DISTINCT ingestion_timestamp) AS deliveries, arg_min(line_id, copy_no) AS first_line_id,
    count(DISTINCT coalesce(overall, '')) > 1
        OR count(DISTINCT coalesce(review_summary, '')) > 1 AS conflicting
FROM ({{cleaned_reviews}})
GROUP BY ALL
HAVING count(*) > 1
