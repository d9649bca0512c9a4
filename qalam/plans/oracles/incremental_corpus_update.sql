-- incremental_corpus_update: exact result restated in DuckDB SQL over the source tables.
WITH merged AS (
    SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'polishing' AS method FROM by_polishing
    UNION ALL SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'title' AS method FROM from_title
    UNION ALL SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'content' AS method FROM from_title_and_content
),
stops AS (SELECT list(word) AS stops FROM stop_words WHERE word IS NOT NULL),
cleaned AS (
    SELECT CAST(date_trunc('month', generated_at) AS DATE) AS month, array_to_string(list_transform(list_filter(regexp_extract_all(regexp_replace(coalesce(original_abstract, ''), '[\x{064B}-\x{0652}]', '', 'g'), '[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda tok: NOT list_contains(stops, tok)), lambda tok: regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(tok, '^و(.{3,})$', '\1'), '^(?:وال|بال|كال|فال|ال|لل)(.{2,})$', '\1'), '^(.{2,})ها$', '\1'), '^(.{2,})ان$', '\1'), '^(.{2,})ات$', '\1'), '^(.{2,})ون$', '\1'), '^(.{2,})ين$', '\1'), '^(.{2,})يه$', '\1'), '^(.{2,})ية$', '\1'), '^(.{2,})ه$', '\1'), '^(.{2,})ة$', '\1'), '^(.{2,})ي$', '\1')), ' ') AS cleaned
    FROM merged CROSS JOIN stops
),
words AS (SELECT month, unnest(list_filter(string_split(cleaned, ' '), lambda p: p <> '')) AS word FROM cleaned),
firsts AS (SELECT month, count(*) AS new_types FROM (SELECT word, min(month) AS month FROM words GROUP BY word) GROUP BY month),
months AS (SELECT month, count(*) AS records FROM cleaned GROUP BY month),
totals AS (SELECT month, count(*) AS words FROM words GROUP BY month)
SELECT month, records, coalesce(words, 0) AS words, coalesce(new_types, 0) AS new_types,
    CAST(sum(coalesce(new_types, 0)) OVER (ORDER BY month) AS BIGINT) AS types_so_far
FROM months LEFT JOIN totals USING (month) LEFT JOIN firsts USING (month)
