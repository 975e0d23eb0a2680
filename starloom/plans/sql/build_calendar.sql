SELECT date_day, day(date_day)::INTEGER AS day_of_month, month(date_day)::INTEGER AS month_of_year,
    monthname(date_day) AS month_name, quarter(date_day)::INTEGER AS quarter_of_year,
    year(date_day)::INTEGER AS year_number, count(review_timestamp) AS review_count
FROM (
    SELECT range::DATE AS date_day FROM range(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY)
)
LEFT JOIN landed_reviews ON review_timestamp = date_day
GROUP BY date_day
