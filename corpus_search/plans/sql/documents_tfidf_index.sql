-- uses: documents_index_prefix
SELECT term, doc_id, tfidf FROM tfidf
