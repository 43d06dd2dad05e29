-- uses: corpus_index_prefix
SELECT corpus_id, term, df FROM doc_freq
