-- stream_clean_abstracts: exact result restated in DuckDB SQL over the source tables.
WITH stops AS (SELECT list(word) AS stops FROM stop_words WHERE word IS NOT NULL)
SELECT event_id, label, array_to_string(list_transform(list_filter(regexp_extract_all(regexp_replace(coalesce(text, ''), '[\x{064B}-\x{0652}]', '', 'g'), '[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda tok: NOT list_contains(stops, tok)), lambda tok: regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(tok, '^و(.{3,})$', '\1'), '^(?:وال|بال|كال|فال|ال|لل)(.{2,})$', '\1'), '^(.{2,})ها$', '\1'), '^(.{2,})ان$', '\1'), '^(.{2,})ات$', '\1'), '^(.{2,})ون$', '\1'), '^(.{2,})ين$', '\1'), '^(.{2,})يه$', '\1'), '^(.{2,})ية$', '\1'), '^(.{2,})ه$', '\1'), '^(.{2,})ة$', '\1'), '^(.{2,})ي$', '\1')), ' ') AS cleaned_text FROM incoming_abstracts CROSS JOIN stops
