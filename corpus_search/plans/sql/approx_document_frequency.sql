-- uses: corpus_index_prefix
SELECT corpus_id, term, df AS df_estimate FROM doc_freq
