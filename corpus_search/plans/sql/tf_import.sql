-- uses: tf_lines_prefix
SELECT export_id, term, doc_id, tf, line_id FROM postings
