-- document_token_stats: exact result restated in DuckDB SQL over the source tables.
WITH merged AS (
    SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'polishing' AS method FROM by_polishing
    UNION ALL SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'title' AS method FROM from_title
    UNION ALL SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'content' AS method FROM from_title_and_content
),
labelled AS (
    SELECT record_id, paper_id, method, 'human' AS label, original_abstract AS text FROM merged
    UNION ALL SELECT record_id, paper_id, method, 'ai' AS label, allam_generated_abstract AS text FROM merged
),
stops AS (SELECT list(word) AS stops FROM stop_words WHERE word IS NOT NULL)
SELECT record_id, method, label,
       CAST(length(coalesce(text, '')) AS INTEGER) AS chars,
       CAST(len(regexp_extract_all(coalesce(text, ''), '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS INTEGER) AS words,
       CAST(len(regexp_extract_all(regexp_replace(coalesce(text, ''), '[\x{064B}-\x{0652}]', '', 'g'), '[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS INTEGER) AS tokens,
       CAST(len(list_filter(regexp_extract_all(regexp_replace(coalesce(text, ''), '[\x{064B}-\x{0652}]', '', 'g'), '[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda tok: NOT list_contains(stops, tok))) AS INTEGER) AS kept_tokens
FROM labelled CROSS JOIN stops
