-- uses: corpus_index_prefix
SELECT corpus_id, term, df, df / n_docs AS share FROM idf WHERE n_docs // df = 1
