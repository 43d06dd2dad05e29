-- uses: corpus_index_prefix
SELECT corpus_id, path, line_no, token_no, doc_id, term FROM token_rows
