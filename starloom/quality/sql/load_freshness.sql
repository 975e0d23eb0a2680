WITH delays AS (
    SELECT ingestion_timestamp::DATE AS load_day, sentiment,
        load_day - nullif(unix_review_timestamp, TIMESTAMP '1970-01-01')::DATE AS delay
    FROM landed_reviews
)
SELECT load_day, count(*) AS review_count,
    (load_day - lag(load_day) OVER (ORDER BY load_day))::INTEGER AS days_since_previous,
    count(*) - count(sentiment) AS unlabelled_count, count(*) FILTER (delay > 7) AS late_count,
    median(delay) AS median_delay, max(delay)::INTEGER AS max_delay
FROM delays
GROUP BY load_day
