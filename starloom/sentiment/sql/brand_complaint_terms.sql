WITH mentions AS (
    SELECT brand, rating,
        unnest(list_distinct(regexp_extract_all(lower(review_summary), {{word_pattern}}))) AS word
    FROM ({{known_reviews}})
    WHERE rating BETWEEN 1 AND 5 AND brand IS NOT NULL
), counts AS (
    SELECT brand, word, count(*) FILTER (rating <= 2) AS low_count,
        count(*) FILTER (rating > 2) AS other_count
    FROM mentions GROUP BY ALL
)
SELECT brand,
    (row_number() OVER (PARTITION BY brand ORDER BY low_count DESC, word))::INTEGER AS rank_no,
    word, low_count, other_count
FROM counts
WHERE low_count >= 2 AND low_count > other_count
QUALIFY rank_no <= 5
