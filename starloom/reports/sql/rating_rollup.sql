SELECT CASE grouping(category, brand, year_number)
        WHEN 0 THEN 'year' WHEN 1 THEN 'brand' WHEN 3 THEN 'category' ELSE 'total'
    END AS rollup_level,
    category, brand, year_number, count(*) AS review_count,
    count(DISTINCT reviewer_id) AS reviewer_count, avg(rating) AS avg_rating,
    count(*) FILTER (sentiment = 'Positive') AS positive_count,
    count(*) FILTER (sentiment = 'Negative') AS negative_count
FROM (SELECT *, year(review_timestamp)::INTEGER AS year_number FROM ({{reported_reviews}}))
GROUP BY ROLLUP (category, brand, year_number)
HAVING count(*) > 0
