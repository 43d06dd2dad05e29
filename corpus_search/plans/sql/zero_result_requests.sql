-- uses: index_requests_prefix
SELECT request_id, corpus_id, query_text, sent_at FROM requests
WHERE request_id NOT IN (SELECT DISTINCT r.request_id FROM request_words r JOIN tfidf t USING (corpus_id, term))
