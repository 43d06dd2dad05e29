-- uses: corpus_index_prefix
SELECT corpus_id, doc_id, term, q.times AS times_in_query, t.tfidf, q.times * t.tfidf AS contribution
FROM tfidf t JOIN (SELECT term, count(*) AS times FROM (SELECT unnest(['the', 'license']) AS term) GROUP BY ALL) q USING (term)
