SELECT * FROM landed_reviews
UNION ALL BY NAME
SELECT * EXCLUDE (line_id, overall, helpful, copy_no)
FROM ({{cleaned_reviews}})
ANTI JOIN landed_reviews USING (reviewer_id, product_id, unix_review_timestamp)
WHERE copy_no = 1
