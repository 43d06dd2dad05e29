-- uses: documents_index_prefix
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, doc_id) AS position, doc_id, score
FROM (SELECT doc_id, sum(tfidf) AS score FROM tfidf JOIN (SELECT unnest(['the', 'license']) AS term) USING (term) GROUP BY ALL)
