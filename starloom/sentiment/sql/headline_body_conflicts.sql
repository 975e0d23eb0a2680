WITH feed AS ({{parsed_reviews}}), texts AS (
    SELECT summary AS text FROM feed UNION SELECT reviewtext FROM feed
), scored AS ({{text_polarities}})
SELECT line_id, headline.polarity AS summary_polarity, body.polarity AS body_polarity,
    body.matched_words AS body_matches
FROM feed
JOIN scored headline ON headline.text = summary
JOIN scored body ON body.text = reviewtext
WHERE headline.polarity * body.polarity < 0
