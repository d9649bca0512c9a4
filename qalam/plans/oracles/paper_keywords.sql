-- paper_keywords: exact result restated in DuckDB SQL over the source tables.
WITH merged AS (
    SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'polishing' AS method FROM by_polishing
    UNION ALL SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'title' AS method FROM from_title
    UNION ALL SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'content' AS method FROM from_title_and_content
),
human AS (
    SELECT paper_id, record_id, 'human' AS label, CAST(NULL AS VARCHAR) AS method, original_abstract AS text FROM merged
    WHERE regexp_matches(original_abstract, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
    QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY generated_at DESC, record_id DESC) = 1
),
texts AS (
    SELECT * FROM human
    UNION ALL SELECT DISTINCT paper_id, record_id, 'ai', method, allam_generated_abstract FROM merged
    WHERE regexp_matches(allam_generated_abstract, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
),
clear AS (SELECT text FROM texts GROUP BY text HAVING count(DISTINCT paper_id) = 1 AND count(DISTINCT label) = 1),
curated AS (
    SELECT *, ('0x' || substr(md5('42:' || CAST(paper_id AS VARCHAR)), 1, 8))::UBIGINT % 10000 AS h
    FROM texts WHERE text IN (SELECT text FROM clear)
),
stops AS (SELECT list(word) AS stops FROM stop_words WHERE word IS NOT NULL),
cleaned AS (
    SELECT paper_id, array_to_string(list_transform(list_filter(regexp_extract_all(regexp_replace(coalesce(text, ''), '[\x{064B}-\x{0652}]', '', 'g'), '[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda tok: NOT list_contains(stops, tok)), lambda tok: regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(tok, '^و(.{3,})$', '\1'), '^(?:وال|بال|كال|فال|ال|لل)(.{2,})$', '\1'), '^(.{2,})ها$', '\1'), '^(.{2,})ان$', '\1'), '^(.{2,})ات$', '\1'), '^(.{2,})ون$', '\1'), '^(.{2,})ين$', '\1'), '^(.{2,})يه$', '\1'), '^(.{2,})ية$', '\1'), '^(.{2,})ه$', '\1'), '^(.{2,})ة$', '\1'), '^(.{2,})ي$', '\1')), ' ') AS cleaned
    FROM curated CROSS JOIN stops WHERE label = 'human'
),
size AS (SELECT count(*) AS n FROM cleaned WHERE cleaned <> ''),
words AS (SELECT paper_id, unnest(string_split(cleaned, ' ')) AS word FROM cleaned),
counts AS (SELECT paper_id, word, count(*) AS tf FROM words WHERE regexp_matches(word, '\p{L}') GROUP BY ALL),
scored AS (
    SELECT paper_id, word, round(tf * ln((n + 1) / (count(*) OVER (PARTITION BY word) + 1)), 6) AS score
    FROM counts CROSS JOIN size
)
SELECT paper_id, CAST(row_number() OVER (PARTITION BY paper_id ORDER BY score DESC, word) AS INTEGER) AS rank, word, score
FROM scored QUALIFY rank <= 10
