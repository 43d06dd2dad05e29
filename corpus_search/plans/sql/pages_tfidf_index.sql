-- uses: pages_index_prefix
SELECT term, page_id, tfidf FROM tfidf
