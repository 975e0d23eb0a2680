SELECT *, CASE
    WHEN year(ingestion_timestamp) < 2021 THEN 1
    WHEN year(ingestion_timestamp) < 2022 THEN 2
    WHEN year(ingestion_timestamp) < 2024 THEN 3
    WHEN year(ingestion_timestamp) < 2025 THEN 4
    ELSE 5
END AS run_no
FROM ({{build_review_fact}})
