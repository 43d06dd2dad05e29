-- uses: corpus_index_prefix
SELECT corpus_id, term, count(*) AS df, list({'doc_id': doc_id, 'tfidf': tfidf} ORDER BY doc_id) AS postings
FROM tfidf GROUP BY ALL
