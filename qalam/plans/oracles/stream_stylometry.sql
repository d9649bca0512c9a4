-- stream_stylometry: exact result restated in DuckDB SQL over the source tables.
SELECT event_id, label,
       CAST(CASE WHEN coalesce(length(text), 0) = 0 THEN 0 ELSE len(regexp_extract_all(text, '[\x{0621}-\x{064A}]')) / length(text) END AS FLOAT) AS f2_letters_chars_ratio,
           CAST(CASE WHEN len(regexp_extract_all(coalesce(text, ''), '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) = 0 THEN 0 ELSE coalesce(list_sum(list_transform(regexp_extract_all(coalesce(text, ''), '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda wd: greatest(1, len(regexp_extract_all(wd, '[اويىآإئؤ]'))))), 0) / len(regexp_extract_all(coalesce(text, ''), '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) END AS FLOAT) AS f23_avg_syllables,
           CAST(len(list_filter(regexp_extract_all(coalesce(text, ''), '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda wd: regexp_matches(wd, '^(?:ال|بال|كال|فال|لل)|(?:ة|ً|ٌ|ٍ|ات|ين|ون)$'))) // 10 AS INTEGER) AS f44_proper_nouns,
           CAST(coalesce(list_sum(list_transform(range(1, len(string_split(coalesce(text, ''), chr(1611)))), lambda i: CASE WHEN regexp_matches((string_split(coalesce(text, ''), chr(1611)))[i][-1:], '^[\p{L}\p{N}_]$') AND regexp_matches((string_split(coalesce(text, ''), chr(1611)))[i + 1][:1], '^[\p{L}\p{N}_]$') THEN 1 ELSE 0 END)), 0) AS INTEGER) AS f65_accusatives,
           CAST(CASE WHEN len(regexp_extract_all(coalesce(text, ''), '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) = 0 THEN 0 ELSE len(list_filter(regexp_extract_all(coalesce(text, ''), '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda wd: regexp_matches(wd, '^(?:ال|بال|كال|فال|لل)|(?:ة|ً|ٌ|ٍ|ات|ين|ون)$') OR regexp_matches(wd, '^(?:سي|ست|سن|سأ|يت|يست)|(?:وا|تم|نا|ت)$'))) / len(regexp_extract_all(coalesce(text, ''), '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) END AS FLOAT) AS f86_lexical_density,
           CAST(CASE WHEN len(regexp_extract_all(coalesce(text, ''), '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) = 0 THEN 0 ELSE ((len(list_filter(regexp_extract_all(coalesce(text, ''), '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda wd: regexp_matches(wd, '^(?:ال|بال|كال|فال|لل)|(?:ة|ً|ٌ|ٍ|ات|ين|ون)$'))) - len(list_filter(regexp_extract_all(coalesce(text, ''), '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda wd: regexp_matches(wd, '^(?:سي|ست|سن|سأ|يت|يست)|(?:وا|تم|نا|ت)$')))) / len(regexp_extract_all(coalesce(text, ''), '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) * 100 + 50 END AS FLOAT) AS f107_formality_score
FROM incoming_abstracts
