-- uses: corpus_index_prefix
SELECT corpus_id, term, df, n_docs, idf FROM idf
