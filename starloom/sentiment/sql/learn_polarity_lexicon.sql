WITH mentions AS (
    SELECT rating,
        unnest(list_distinct(regexp_extract_all(lower(review_summary), {{word_pattern}}))) AS word
    FROM landed_reviews WHERE rating BETWEEN 1 AND 5
)
SELECT word, count(*) AS review_count, avg(rating - 3) / 2 AS learned_polarity,
    polarity AS listed_polarity
FROM mentions LEFT JOIN sentiment_lexicon USING (word)
GROUP BY word, polarity
HAVING count(*) >= 5
