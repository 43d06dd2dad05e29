-- uses: corpus_index_prefix
SELECT * FROM (
SELECT corpus_id, row_number() OVER (PARTITION BY corpus_id ORDER BY round(score, 6) DESC, doc_id) AS position, doc_id, score
FROM (SELECT corpus_id, doc_id, sum(t.tfidf) AS score
      FROM tfidf t JOIN (SELECT unnest(['the', 'license']) AS term) q USING (term) GROUP BY ALL)) WHERE position <= 10
