-- Feed products that have an id, with missing cells as nulls and literals as JSON.
WITH cells AS (
    SELECT line_id, delivered_at,
        CASE WHEN COLUMNS(* EXCLUDE (line_id, delivered_at)) NOT IN ({{missing_markers}})
            THEN COLUMNS(* EXCLUDE (line_id, delivered_at)) END
    FROM product_feed
), literals AS (
    SELECT cell, {{literal_as_json}} AS parsed
    FROM (SELECT salesrank AS cell FROM cells UNION SELECT categories FROM cells)
)
SELECT cells.*, ranks.parsed AS rank_json, paths.parsed AS category_json,
    CASE WHEN regexp_full_match(translate(price, '$,', ''), {{number_pattern}})
        AND isfinite(try_cast(translate(price, '$,', '') AS DOUBLE))
        THEN try_cast(translate(price, '$,', '') AS DOUBLE) END AS amount
FROM cells
LEFT JOIN literals ranks ON ranks.cell = salesrank
LEFT JOIN literals paths ON paths.cell = categories
WHERE asin IS NOT NULL
