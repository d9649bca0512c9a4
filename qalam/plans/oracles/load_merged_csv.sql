-- load_merged_csv: exact result restated in DuckDB SQL over the source tables.
WITH merged AS (
    SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'polishing' AS method FROM by_polishing
    UNION ALL SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'title' AS method FROM from_title
    UNION ALL SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'content' AS method FROM from_title_and_content
),
csv_merged AS (
    SELECT record_id, paper_id, NULLIF(journal_code, '') AS journal_code, pub_year, NULLIF(title, '') AS title,
           NULLIF(original_abstract, '') AS original_abstract,
           NULLIF(allam_generated_abstract, '') AS allam_generated_abstract, generated_at, method
    FROM merged
)
SELECT * FROM csv_merged
