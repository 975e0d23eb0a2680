SELECT * REPLACE (coalesce(sentiment, 'None') AS sentiment) FROM landed_reviews
