WITH reviews AS (SELECT * FROM landed_reviews)
SELECT * FROM ({{reviewer_history}})
