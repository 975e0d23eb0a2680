WITH activity AS (
    SELECT reviewer_id, date_sk,
        date_trunc('month', min(date_sk) OVER (PARTITION BY reviewer_id))::DATE AS cohort_month
    FROM ({{build_review_fact}}) WHERE date_sk IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT reviewer_id) AS cohort_size FROM activity GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, date_sk)::INTEGER AS months_since,
    count(DISTINCT reviewer_id) AS active_reviewers, cohort_size,
    count(DISTINCT reviewer_id) / cohort_size AS retention
FROM activity JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
