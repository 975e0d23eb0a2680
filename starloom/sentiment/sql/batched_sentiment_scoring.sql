WITH numbered AS (
    SELECT line_id, delivered_at, summary AS text,
        (row_number() OVER (PARTITION BY delivered_at ORDER BY line_id) - 1) // 500 + 1 AS batch_no
    FROM ({{parsed_reviews}})
), marked AS (
    SELECT *,
        max(coalesce(length(text), 0)) OVER (PARTITION BY delivered_at, batch_no) > 400 AS failed
    FROM numbered
)
SELECT line_id, delivered_at, batch_no, failed AS batch_failed,
    CASE WHEN NOT failed THEN {{keyword_label}} END AS sentiment
FROM marked
