WITH repaired AS (
    SELECT * EXCLUDE (text) REPLACE (coalesce(sentiment, {{keyword_label}}) AS sentiment)
    FROM (SELECT *, review_summary AS text FROM landed_reviews)
)
SELECT report, year_number, month_name, category, brand, count_type, avg_rating, positive_count,
    negative_count, count_value
FROM (
    WITH landed_reviews AS (SELECT * FROM repaired)
    SELECT 'avg_rating_by_category_month' AS report, * FROM ({{avg_rating_by_category_month}})
    UNION ALL BY NAME
    SELECT 'avg_rating_by_brand_month' AS report, * FROM ({{avg_rating_by_brand_month}})
    UNION ALL BY NAME
    SELECT 'sentiment_counts_by_brand' AS report, * FROM ({{sentiment_counts_by_brand}})
    UNION ALL BY NAME
    SELECT 'sentiment_extremes' AS report, * FROM ({{sentiment_extremes}})
)
