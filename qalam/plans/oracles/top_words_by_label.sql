-- top_words_by_label: exact result restated in DuckDB SQL over the source tables.
WITH merged AS (
    SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'polishing' AS method FROM by_polishing
    UNION ALL SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'title' AS method FROM from_title
    UNION ALL SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'content' AS method FROM from_title_and_content
),
labelled AS (
    SELECT record_id, paper_id, method, 'human' AS label, original_abstract AS text FROM merged
    UNION ALL SELECT record_id, paper_id, method, 'ai' AS label, allam_generated_abstract AS text FROM merged
),
stops AS (SELECT list(word) AS stops FROM stop_words WHERE word IS NOT NULL),
cleaned_labelled AS (
    SELECT record_id, method, label, array_to_string(list_transform(list_filter(regexp_extract_all(regexp_replace(coalesce(text, ''), '[\x{064B}-\x{0652}]', '', 'g'), '[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda tok: NOT list_contains(stops, tok)), lambda tok: regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(tok, '^و(.{3,})$', '\1'), '^(?:وال|بال|كال|فال|ال|لل)(.{2,})$', '\1'), '^(.{2,})ها$', '\1'), '^(.{2,})ان$', '\1'), '^(.{2,})ات$', '\1'), '^(.{2,})ون$', '\1'), '^(.{2,})ين$', '\1'), '^(.{2,})يه$', '\1'), '^(.{2,})ية$', '\1'), '^(.{2,})ه$', '\1'), '^(.{2,})ة$', '\1'), '^(.{2,})ي$', '\1')), ' ') AS cleaned_text
    FROM labelled CROSS JOIN stops
),
label_words AS (
    SELECT method, label, unnest(list_filter(string_split(cleaned_text, ' '), lambda p: p <> '')) AS word
    FROM cleaned_labelled WHERE cleaned_text <> ''
),
counts AS (SELECT label, word, count(*) AS count FROM label_words GROUP BY label, word),
ranked AS (SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM counts)
SELECT * FROM ranked WHERE rank <= 20
