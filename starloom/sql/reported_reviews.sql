-- The reviews that count in reports: of a known product and dated inside the calendar.
SELECT *, date_trunc('month', review_timestamp)::DATE AS month_start
FROM ({{known_reviews}})
WHERE review_timestamp BETWEEN DATE '2000-01-01' AND DATE '2030-12-30'
