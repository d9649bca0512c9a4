-- bigram_frequency: exact result restated in DuckDB SQL over the source tables.
WITH merged AS (
    SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'polishing' AS method FROM by_polishing
    UNION ALL SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'title' AS method FROM from_title
    UNION ALL SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'content' AS method FROM from_title_and_content
),
stops AS (SELECT list(word) AS stops FROM stop_words WHERE word IS NOT NULL),
cleaned AS (
    SELECT array_to_string(list_transform(list_filter(regexp_extract_all(regexp_replace(coalesce(original_abstract, ''), '[\x{064B}-\x{0652}]', '', 'g'), '[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda tok: NOT list_contains(stops, tok)), lambda tok: regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(tok, '^و(.{3,})$', '\1'), '^(?:وال|بال|كال|فال|ال|لل)(.{2,})$', '\1'), '^(.{2,})ها$', '\1'), '^(.{2,})ان$', '\1'), '^(.{2,})ات$', '\1'), '^(.{2,})ون$', '\1'), '^(.{2,})ين$', '\1'), '^(.{2,})يه$', '\1'), '^(.{2,})ية$', '\1'), '^(.{2,})ه$', '\1'), '^(.{2,})ة$', '\1'), '^(.{2,})ي$', '\1')), ' ') AS fully_cleaned_abstract
    FROM merged CROSS JOIN stops
),
toks AS (
    SELECT string_split(fully_cleaned_abstract, ' ') AS t FROM cleaned
    WHERE fully_cleaned_abstract IS NOT NULL AND fully_cleaned_abstract <> ''
),
grams AS (
    SELECT unnest(list_transform(range(1, len(t) - 1 + 1), lambda i: array_to_string(t[i:i + 1], ' '))) AS bigram
    FROM toks WHERE len(t) >= 2
)
SELECT bigram, count(*) AS count FROM grams GROUP BY bigram
