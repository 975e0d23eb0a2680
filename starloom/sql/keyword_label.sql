-- Keyword label of the column `text`.
CASE sign(({{keyword_hits}}).positive - ({{keyword_hits}}).negative)
    WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' WHEN 0 THEN 'Neutral'
END
