SELECT line_id, column_name, reviewerid AS reviewer_id, asin AS product_id, raw_value
FROM (
    SELECT *, unnest(['overall', 'unixreviewtime', 'reviewtime']) AS column_name,
        unnest([overall, unixreviewtime, reviewtime]) AS raw_value,
        unnest([stars IS NULL, epoch_seconds IS NULL, written_on IS NULL]) AS unreadable
    FROM ({{parsed_reviews}})
)
WHERE reviewerid IS NOT NULL AND asin IS NOT NULL AND raw_value IS NOT NULL AND unreadable
