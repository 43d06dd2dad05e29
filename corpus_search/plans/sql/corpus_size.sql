-- uses: corpus_index_prefix
SELECT corpus_id, n_docs_found, n_docs FROM sizes
