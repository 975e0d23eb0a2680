WITH windowed AS (
    SELECT *, date_trunc('week', review_timestamp)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM ({{reported_reviews}}) WHERE brand IS NOT NULL
)
SELECT brand, window_start, count(*) AS review_count,
    count(*) FILTER (sentiment = 'Negative') AS negative_count,
    negative_count / review_count AS negative_share
FROM windowed
GROUP BY brand, window_start
HAVING review_count >= 5 AND 4 * negative_count >= review_count
