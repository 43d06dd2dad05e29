-- uses: corpus_index_prefix
SELECT corpus_id, df, count(*) AS n_terms FROM doc_freq GROUP BY ALL
