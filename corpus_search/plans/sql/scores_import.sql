-- uses: score_lines_prefix
SELECT line_id, run_id, doc_id, score FROM valid
