-- Common table expressions for search-output lines: valid lines parsed into scores (DuckDB dialect).
WITH checked AS (
    SELECT *, length(line) - length(replace(line, chr(9), '')) AS tabs,
        split_part(line, chr(9), 1) AS p_doc, split_part(line, chr(9), 2) AS p_value
    FROM score_export_lines
),
valid AS (
    SELECT line_id, run_id, p_doc AS doc_id, CAST(p_value AS DOUBLE) AS score FROM checked
    WHERE tabs = 1 AND p_doc <> ''
      AND regexp_full_match(p_value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(p_value AS DOUBLE))
)
