WITH corrections AS (
    SELECT * FROM ({{cleaned_reviews}})
    QUALIFY row_number() OVER (
        PARTITION BY reviewer_id, product_id, unix_review_timestamp
        ORDER BY ingestion_timestamp DESC, line_id
    ) = 1
), reviews AS (
    SELECT * FROM landed_reviews
    ANTI JOIN corrections USING (reviewer_id, product_id, unix_review_timestamp)
    UNION ALL BY NAME
    SELECT * FROM corrections
)
{{fact_rows}}
