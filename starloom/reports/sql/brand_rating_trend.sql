WITH monthly AS (
    SELECT brand, month_start, count(*) AS review_count, sum(rating)::DOUBLE AS total
    FROM ({{reported_reviews}}) WHERE brand IS NOT NULL GROUP BY ALL
), paired AS (
    SELECT m.*, date_diff('month', e.month_start, m.month_start) AS back,
        e.total AS earlier_total, e.review_count AS earlier_count
    FROM monthly m JOIN monthly e USING (brand)
)
SELECT brand, month_start, review_count, total / review_count AS avg_rating,
    max(earlier_total / earlier_count) FILTER (back = 1) AS prior_month_avg,
    max(earlier_total / earlier_count) FILTER (back = 12) AS prior_year_avg,
    sum(earlier_total) FILTER (back BETWEEN 0 AND 2)
        / sum(earlier_count) FILTER (back BETWEEN 0 AND 2) AS trailing_avg
FROM paired
GROUP BY brand, month_start, review_count, total
