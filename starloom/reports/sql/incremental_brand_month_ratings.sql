SELECT brand, month_start, count(*) AS review_count, avg(rating) AS avg_rating,
    count(DISTINCT year(ingestion_timestamp))::INTEGER AS runs_touched,
    max(year(ingestion_timestamp))::INTEGER AS last_run_year
FROM ({{reported_reviews}})
WHERE brand IS NOT NULL
GROUP BY ALL
