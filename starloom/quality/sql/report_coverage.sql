SELECT date_trunc('month', r.ingestion_timestamp)::DATE AS load_month,
    CASE
        WHEN review_timestamp IS NULL THEN 'no_date'
        WHEN review_timestamp NOT BETWEEN DATE '2000-01-01' AND DATE '2030-12-30'
            THEN 'outside_calendar'
        WHEN p.ingestion_timestamp IS NULL THEN 'unknown_product'
        WHEN product_brand IS NULL THEN 'no_brand'
        ELSE 'all_reports'
    END AS outcome,
    count(*) AS review_count, count(*) FILTER (rating = 0) AS zero_ratings,
    avg(rating) AS avg_rating
FROM landed_reviews r LEFT JOIN landed_products p USING (product_id)
GROUP BY ALL
