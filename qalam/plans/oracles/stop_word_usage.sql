-- stop_word_usage: exact result restated in DuckDB SQL over the source tables.
WITH merged AS (
    SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'polishing' AS method FROM by_polishing
    UNION ALL SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'title' AS method FROM from_title
    UNION ALL SELECT record_id, paper_id, journal_code, pub_year, title, original_abstract, allam_generated_abstract, generated_at, 'content' AS method FROM from_title_and_content
),
labelled AS (
    SELECT record_id, paper_id, method, 'human' AS label, original_abstract AS text FROM merged
    UNION ALL SELECT record_id, paper_id, method, 'ai' AS label, allam_generated_abstract AS text FROM merged
),
toks AS (SELECT label, regexp_extract_all(regexp_replace(coalesce(text, ''), '[\x{064B}-\x{0652}]', '', 'g'), '[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS t FROM labelled),
totals AS (SELECT label, sum(len(t)) AS label_tokens FROM toks GROUP BY label),
hits AS (SELECT label, unnest(t) AS word FROM toks),
hit_counts AS (SELECT label, word, count(*) AS occurrences FROM hits GROUP BY label, word),
grid AS (SELECT l.label, s.word FROM (VALUES ('human'), ('ai')) AS l(label) CROSS JOIN (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL) s)
SELECT g.label, g.word, CAST(coalesce(h.occurrences, 0) AS BIGINT) AS occurrences,
       CAST(coalesce(t.label_tokens, 0) AS BIGINT) AS label_tokens,
       CASE WHEN coalesce(t.label_tokens, 0) = 0 THEN 0.0 ELSE coalesce(h.occurrences, 0) * 1000.0 / t.label_tokens END AS per_thousand
FROM grid g LEFT JOIN totals t ON g.label = t.label LEFT JOIN hit_counts h ON g.label = h.label AND g.word = h.word
