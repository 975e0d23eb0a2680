SELECT brand, count(*) FILTER (sentiment = 'Positive') AS positive_count,
    count(*) FILTER (sentiment = 'Negative') AS negative_count
FROM ({{reported_reviews}})
WHERE brand IS NOT NULL
GROUP BY brand
ORDER BY brand
