WITH cells AS (
    SELECT 'reviews' AS feed, * FROM review_feed
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_id, delivered_at))))
    UNION ALL
    SELECT 'products', * FROM product_feed
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_id, delivered_at))))
)
SELECT feed, delivered_at, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (is_marker) AS marker_count,
    count(DISTINCT cell) FILTER (NOT is_marker) AS distinct_count,
    (max(length(cell)) FILTER (NOT is_marker))::INTEGER AS max_length
FROM (SELECT *, cell IN ({{missing_markers}}) AS is_marker FROM cells)
GROUP BY ALL
