-- human_ai_label_report: exact result restated in DuckDB SQL over the source tables.
WITH merged AS (
    SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'polishing' AS method FROM by_polishing
    UNION ALL SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'title' AS method FROM from_title
    UNION ALL SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'content' AS method FROM from_title_and_content
),
labelled AS (
    SELECT record_id, paper_id, method, 'human' AS label, original_abstract AS text FROM merged
    UNION ALL SELECT record_id, paper_id, method, 'ai' AS label, allam_generated_abstract AS text FROM merged
)
SELECT label, count(*) AS count FROM labelled GROUP BY label
