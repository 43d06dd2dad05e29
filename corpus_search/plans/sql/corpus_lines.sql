-- uses: corpus_index_prefix
SELECT corpus_id, path, line_no, doc_id, line FROM line_rows
