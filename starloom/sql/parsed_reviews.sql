-- The review feed with missing cells as nulls, and its numbers and dates where readable.
WITH cells AS (
    SELECT line_id, delivered_at,
        CASE WHEN COLUMNS(* EXCLUDE (line_id, delivered_at)) NOT IN ({{missing_markers}})
            THEN COLUMNS(* EXCLUDE (line_id, delivered_at)) END
    FROM review_feed
), numbers AS (
    SELECT *,
        CASE WHEN regexp_full_match(overall, {{number_pattern}})
            THEN try_cast(overall AS DOUBLE) END AS any_stars,
        CASE WHEN regexp_full_match(unixreviewtime, {{number_pattern}})
            THEN try_cast(unixreviewtime AS DOUBLE) END AS any_seconds,
        regexp_extract(reviewtime, '^(\d{1,2}) +(\d{1,2}), +(\d{4})$', ['m', 'd', 'y']) AS parts
    FROM cells
)
SELECT * EXCLUDE (any_stars, any_seconds, parts),
    CASE WHEN isfinite(any_stars) THEN any_stars END AS stars,
    CASE WHEN abs(any_seconds) < 9e9 THEN trunc(any_seconds)::BIGINT END AS epoch_seconds,
    CASE WHEN parts.y > '0000'
        THEN try_cast(parts.y || '-' || parts.m || '-' || parts.d AS DATE) END AS written_on
FROM numbers
