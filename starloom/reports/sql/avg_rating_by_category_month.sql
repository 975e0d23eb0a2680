SELECT year(review_timestamp)::INTEGER AS year_number, monthname(review_timestamp) AS month_name,
    category, avg(rating) AS avg_rating
FROM ({{reported_reviews}})
GROUP BY ALL
ORDER BY year_number, month_name, category
