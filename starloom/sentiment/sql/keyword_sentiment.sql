SELECT line_id, ({{keyword_hits}}).positive::INTEGER AS positive_hits,
    ({{keyword_hits}}).negative::INTEGER AS negative_hits, {{keyword_label}} AS sentiment
FROM (SELECT line_id, summary AS text FROM ({{parsed_reviews}}))
