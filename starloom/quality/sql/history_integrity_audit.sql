WITH versions AS (
    SELECT 'product' AS dimension, product_id AS key_value, valid_from, valid_to
    FROM product_versions
    UNION ALL SELECT 'reviewer', reviewer_id, valid_from, valid_to FROM reviewer_versions
), marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM versions earlier
        WHERE earlier.dimension = v.dimension AND earlier.key_value = v.key_value
            AND earlier.valid_from < v.valid_from
            AND coalesce(earlier.valid_to, 'infinity') > v.valid_from
    ) AS overlapped
    FROM versions v
)
SELECT dimension, key_value, count(*) AS row_count, count(*) - count(valid_to) AS open_rows,
    count(*) - count(DISTINCT valid_from) AS repeated_starts,
    count(*) FILTER (valid_to <= valid_from) AS bad_intervals,
    count(*) FILTER (overlapped) AS overlapping_rows
FROM marked
GROUP BY dimension, key_value
HAVING open_rows > 1 OR repeated_starts + bad_intervals + overlapping_rows > 0
