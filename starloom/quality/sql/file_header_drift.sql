WITH files AS (
    SELECT 'reviews' AS feed, file_id, body,
        ['reviewerid', 'asin', 'reviewername', 'helpful', 'reviewtext', 'overall', 'summary',
         'unixreviewtime', 'reviewtime'] AS declared
    FROM review_files
    UNION ALL
    SELECT 'products', file_id, body,
        ['metadataid', 'asin', 'salesrank', 'imurl', 'categories', 'title', 'description', 'price',
         'related', 'brand']
    FROM product_files
), headers AS (
    SELECT *, coalesce(list_transform(
        regexp_extract_all(
            ',' || nullif(regexp_extract(body, '(?:"[^"]*"|[^"\r\n])+'), ''),
            ',((?:"[^"]*"|[^",])*)',
            1
        ),
        lambda cell: CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
    ), []) AS found
    FROM files
)
SELECT feed, file_id,
    unnest(list_filter(declared, lambda name: name NOT IN found)) AS column_name, 'dropped' AS drift
FROM headers
UNION
SELECT feed, file_id, unnest(list_filter(found, lambda name: name NOT IN declared)), 'added'
FROM headers
