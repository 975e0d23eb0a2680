-- Keyword counts of the column `text`, null if it is blank.
CASE WHEN regexp_matches(text, {{visible_pattern}}) THEN struct_pack(
    positive := len(list_filter(
        ['great', 'excellent', 'amazing', 'love', 'good', 'happy', 'perfect', 'nice', 'best',
         'awesome', 'recommend', '👍'],
        lambda keyword: contains(lower(text), keyword)
    )),
    negative := len(list_filter(
        ['bad', 'terrible', 'horrible', 'poor', 'disappointed', 'waste', 'broken', 'not good',
         'awful', 'unhappy', '👎'],
        lambda keyword: contains(lower(text), keyword)
    ))
) END
