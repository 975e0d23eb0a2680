WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(valid_from)),
        date_trunc('month', max(valid_from)) + INTERVAL 1 MONTH,
        INTERVAL 1 MONTH
    )) AS midnight
    FROM product_versions
), listed AS (
    SELECT * FROM months
    JOIN product_versions ON valid_from <= midnight AND coalesce(valid_to, 'infinity') > midnight
    QUALIFY row_number() OVER (PARTITION BY midnight, product_id ORDER BY valid_from DESC) = 1
)
SELECT midnight::DATE AS month_start, category, count(*) AS product_count,
    count(DISTINCT brand) AS brand_count,
    avg(product_price) FILTER (isfinite(product_price) AND product_price >= 0) AS avg_price
FROM listed
GROUP BY ALL
