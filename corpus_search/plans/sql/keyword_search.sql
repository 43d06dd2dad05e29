-- uses: corpus_index_prefix
SELECT corpus_id, doc_id, sum(t.tfidf) AS score
FROM tfidf t JOIN (SELECT unnest(['the', 'license']) AS term) q USING (term) GROUP BY ALL
