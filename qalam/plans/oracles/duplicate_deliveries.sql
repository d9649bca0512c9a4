-- duplicate_deliveries: exact result restated in DuckDB SQL over the source tables.
WITH merged AS (
    SELECT record_id, 'polishing' AS method FROM by_polishing
    UNION ALL SELECT record_id, 'title' AS method FROM from_title
    UNION ALL SELECT record_id, 'content' AS method FROM from_title_and_content
),
per_key AS (SELECT method, record_id, count(*) AS copies FROM merged GROUP BY method, record_id)
SELECT method, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_records,
       count(*) FILTER (WHERE copies > 1) AS repeated_records, CAST(sum(copies - 1) AS BIGINT) AS extra_copies
FROM per_key GROUP BY method
