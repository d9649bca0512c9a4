-- curated_detection_corpus: exact result restated in DuckDB SQL over the source tables.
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
)
SELECT paper_id, record_id, label, method, text,
    CASE WHEN h < 7000 THEN 'train' WHEN h < 8500 THEN 'val' ELSE 'test' END AS split
FROM curated
