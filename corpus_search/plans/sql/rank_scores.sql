-- uses: score_lines_prefix
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY score DESC, doc_id, line_id) AS position, doc_id, score FROM valid
