-- detect_text_column: exact result restated in DuckDB SQL over the source tables.
SELECT * FROM (VALUES
    ('merged', false, 'original_abstract'), ('merged', true, 'original_abstract'),
    ('cleaned', false, 'original_abstract'), ('cleaned', true, 'original_abstract'),
    ('labelled', false, 'text'), ('labelled', true, 'text')
) AS t(source, skip_derived, column_name)
