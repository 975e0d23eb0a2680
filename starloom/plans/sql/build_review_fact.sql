WITH reviews AS (SELECT * FROM landed_reviews)
{{fact_rows}}
