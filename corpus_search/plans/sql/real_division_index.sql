-- uses: corpus_index_prefix
SELECT c.corpus_id, c.term, c.doc_id, (1 + log10(c.cnt)) * log10(1 + i.n_docs / i.df) AS tfidf
FROM counts c JOIN idf i USING (corpus_id, term)
