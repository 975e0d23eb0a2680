-- Lexicon scores of each different non-blank `text` in the relation `texts`.
WITH split AS (
    SELECT DISTINCT text, [''] || regexp_extract_all(lower(text), {{word_pattern}}) AS words
    FROM texts
    WHERE regexp_matches(text, {{visible_pattern}})
), occurrences AS (
    SELECT text, unnest(words) AS word_before, unnest(words[2:]) AS word FROM split
), scores AS (
    SELECT text, CASE WHEN own.polarity IS NOT NULL
        THEN greatest(-1, least(1, own.polarity * coalesce(earlier.factor, 1))) END AS score
    FROM occurrences
    LEFT JOIN sentiment_lexicon own ON own.word = occurrences.word
    LEFT JOIN sentiment_lexicon earlier ON earlier.word = nullif(word_before, '')
)
SELECT text, count(score)::INTEGER AS matched_words, coalesce(avg(score), 0) AS polarity,
    CASE
        WHEN sum(score) > 0.6 * count(score) THEN 'Positive'
        WHEN sum(score) < -0.6 * count(score) THEN 'Negative'
        ELSE 'Neutral'
    END AS sentiment
FROM scores
GROUP BY text
