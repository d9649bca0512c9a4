-- preview_sample: exact result restated in DuckDB SQL over the source tables.
WITH merged AS (
    SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'polishing' AS method FROM by_polishing
    UNION ALL SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'title' AS method FROM from_title
    UNION ALL SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'content' AS method FROM from_title_and_content
),
one_copy AS (SELECT *, row_number() OVER (PARTITION BY record_id) AS copy FROM merged),
top3 AS (SELECT * FROM one_copy WHERE copy = 1 ORDER BY record_id LIMIT 3)
SELECT record_id, paper_id,
       CASE WHEN length(journal_code) > 40 THEN substr(journal_code, 1, 37) || '...' ELSE journal_code END AS journal_code,
       pub_year,
       CASE WHEN length(title) > 40 THEN substr(title, 1, 37) || '...' ELSE title END AS title,
       CASE WHEN length(original_abstract) > 40 THEN substr(original_abstract, 1, 37) || '...' ELSE original_abstract END AS original_abstract,
       CASE WHEN length(allam_generated_abstract) > 40 THEN substr(allam_generated_abstract, 1, 37) || '...' ELSE allam_generated_abstract END AS allam_generated_abstract,
       generated_at,
       CASE WHEN length(method) > 40 THEN substr(method, 1, 37) || '...' ELSE method END AS method
FROM top3 ORDER BY record_id
