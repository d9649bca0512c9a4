-- paper_subset_coverage: exact result restated in DuckDB SQL over the source tables.
WITH merged AS (
    SELECT paper_id, original_abstract, 'polishing' AS method FROM by_polishing
    UNION ALL SELECT paper_id, original_abstract, 'title' AS method FROM from_title
    UNION ALL SELECT paper_id, original_abstract, 'content' AS method FROM from_title_and_content
),
per_paper AS (
    SELECT paper_id,
           array_to_string(list_sort(list_distinct(list(method))), ',') AS subsets,
           count(DISTINCT original_abstract) FILTER (WHERE coalesce(regexp_matches(original_abstract, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)) AS texts
    FROM merged GROUP BY paper_id
)
SELECT subsets, count(*) AS papers, count(*) FILTER (WHERE texts > 1) AS differing_papers
FROM per_paper GROUP BY subsets
