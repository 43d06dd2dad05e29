-- uses: corpus_index_prefix
SELECT corpus_id, term, doc_id, tfidf FROM tfidf
