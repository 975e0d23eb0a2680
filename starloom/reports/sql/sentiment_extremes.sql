WITH ranked AS ({{rank_brands}})
SELECT brand, positive_count AS count_value, 'Max Positive' AS count_type
FROM ranked WHERE rn_positive = 1
UNION ALL
SELECT brand, negative_count, 'Max Negative' FROM ranked WHERE rn_negative = 1
