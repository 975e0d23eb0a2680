WITH texts AS (
    SELECT floor(rating)::INTEGER AS stars, sentiment AS stored_label, review_summary AS text
    FROM landed_reviews WHERE rating BETWEEN 1 AND 5
), labelled AS (
    SELECT 'stored' AS scorer, stars, stored_label AS label FROM texts
    UNION ALL
    SELECT 'keyword', stars, {{keyword_label}} FROM texts
    UNION ALL
    SELECT 'polarity', stars, sentiment FROM texts LEFT JOIN ({{text_polarities}}) USING (text)
)
SELECT scorer, stars, coalesce(label, 'None') AS sentiment, count(*) AS review_count,
    count(*) / sum(count(*)) OVER (PARTITION BY scorer, stars) AS review_share
FROM labelled
GROUP BY 1, 2, 3
