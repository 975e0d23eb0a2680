WITH staged_reviews AS ({{refresh_staging}}),
    calendar AS (SELECT * EXCLUDE (review_count) FROM ({{build_calendar}})),
    fact AS (SELECT * EXCLUDE (review_summary) FROM ({{build_review_fact}})),
    dim_product AS (SELECT * EXCLUDE (valid_to, updated_at) FROM ({{snapshot_product_dimension}})),
    dim_reviewer AS (
        SELECT * EXCLUDE (valid_to, updated_at) FROM ({{snapshot_reviewer_dimension}})
    ),
    checked_rows AS (
        SELECT 'staged_reviews' AS table_name, to_json(struct_pack(reviewer_id, product_id)) AS doc
        FROM staged_reviews
        UNION ALL SELECT 'staged_products', to_json(struct_pack(product_id)) FROM landed_products
        UNION ALL SELECT 'calendar', to_json(calendar) FROM calendar
        UNION ALL SELECT 'fact', to_json(fact) FROM fact
        UNION ALL SELECT 'dim_reviewer', to_json(dim_reviewer) FROM dim_reviewer
        UNION ALL
        SELECT 'dim_product', to_json(p) FROM (SELECT * EXCLUDE (product_price) FROM dim_product) p
    ), cells AS (
        SELECT table_name, unnest(json_keys(doc)) AS column_name, unnest(doc ->> '$.*') AS cell
        FROM checked_rows
    ), bounds(column_name, low, high) AS (
        VALUES ('day_of_month', 1, 31), ('month_of_year', 1, 12), ('quarter_of_year', 1, 4),
            ('year_number', 2000, 2030), ('rating', 1, 5)
    ), parents AS (
        SELECT DISTINCT replace(column_name, 'date_day', 'date_sk') AS column_name, cell, 1 AS found
        FROM cells WHERE table_name IN ('dim_product', 'dim_reviewer', 'calendar')
    ), outcomes AS (
        SELECT table_name, column_name, 'not_null' AS check_name, count(*) - count(cell) AS failures
        FROM cells GROUP BY ALL
        UNION ALL
        SELECT table_name, column_name, 'id_format',
            count(*) FILTER (NOT regexp_full_match(cell, '[A-Z0-9]{10}'))
        FROM cells WHERE column_name = 'product_id' AND table_name <> 'fact' GROUP BY ALL
        UNION ALL
        SELECT table_name, column_name, 'unique', count(*) FILTER (copies > 1)
        FROM (SELECT *, count(cell) AS copies FROM cells GROUP BY ALL)
        WHERE column_name IN ('date_day', 'review_sk', 'scd_id') GROUP BY ALL
        UNION ALL
        SELECT table_name, column_name, 'between',
            count(*) FILTER (try_cast(cell AS DOUBLE) NOT BETWEEN low AND high)
        FROM cells JOIN bounds USING (column_name) GROUP BY ALL
        UNION ALL
        SELECT table_name, column_name, 'accepted_values', count(*) FILTER (CASE column_name
            WHEN 'sentiment' THEN cell NOT IN ('Positive', 'Negative', 'Neutral', 'None')
            ELSE cell NOT IN ('true', 'false') END)
        FROM cells WHERE column_name IN ('sentiment', 'is_current') GROUP BY ALL
        UNION ALL
        SELECT table_name, column_name, 'relationship', count(cell) - count(found)
        FROM cells LEFT JOIN parents USING (column_name, cell)
        WHERE table_name = 'fact' AND column_name IN ('reviewer_id', 'product_id', 'date_sk')
        GROUP BY ALL
        UNION ALL
        SELECT 'dim_product', 'product_price', 'at_least', count(*) FILTER (product_price < 0)
        FROM dim_product
        UNION ALL
        SELECT 'dim_product', 'product_price', 'column_type',
            (typeof(max(product_price)) <> 'DOUBLE')::BIGINT
        FROM dim_product
    )
SELECT *, failures = 0 AS passed FROM outcomes
