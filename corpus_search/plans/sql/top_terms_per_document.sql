-- uses: corpus_index_prefix
SELECT * FROM (SELECT corpus_id, doc_id,
 row_number() OVER (PARTITION BY corpus_id, doc_id ORDER BY round(tfidf, 6) DESC, term) AS position, term, tfidf FROM tfidf)
WHERE position <= 10
