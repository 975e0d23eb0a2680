-- The reviewer history after a snapshot of the relation `reviews`.
WITH source AS ({{latest_names}}), confirmed AS (
    SELECT DISTINCT v.* FROM reviewer_versions v JOIN source s USING (reviewer_id)
    WHERE valid_to IS NULL AND v.reviewer_name IS NOT DISTINCT FROM s.reviewer_name
)
SELECT *, valid_to IS NULL AS is_current FROM (
    SELECT * FROM confirmed
    UNION ALL
    SELECT * REPLACE (coalesce(valid_to, TIMESTAMP '2025-07-01 04:00:00') AS valid_to)
    FROM (SELECT * FROM reviewer_versions EXCEPT SELECT * FROM confirmed)
    UNION ALL
    SELECT md5(reviewer_id || '|2025-07-01 04:00:00'), *,
        TIMESTAMP '2025-07-01 04:00:00', NULL, TIMESTAMP '2025-07-01 04:00:00'
    FROM source ANTI JOIN confirmed USING (reviewer_id)
)
