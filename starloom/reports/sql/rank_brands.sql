SELECT *, row_number() OVER (ORDER BY positive_count DESC, brand) AS rn_positive,
    row_number() OVER (ORDER BY negative_count DESC, brand) AS rn_negative
FROM ({{sentiment_counts_by_brand}})
