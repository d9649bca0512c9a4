-- merge_word_counts: exact result restated in DuckDB SQL over the source tables.
WITH stripped AS (
    SELECT regexp_replace(line, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS s FROM count_lines
),
cut AS (
    SELECT s[1:strpos(s, chr(9)) - 1] AS word,
           translate(regexp_replace(s[strpos(s, chr(9)) + 1:], '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
                     '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789') AS rest
    FROM stripped WHERE strpos(s, chr(9)) > 0
)
SELECT word, CAST(sum(CAST(replace(rest, '_', '') AS BIGINT)) AS BIGINT) AS count
FROM cut WHERE regexp_matches(rest, '^[+-]?[0-9](?:_?[0-9])*$')
GROUP BY word
