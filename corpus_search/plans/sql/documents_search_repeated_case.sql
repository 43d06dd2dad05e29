-- uses: documents_index_prefix
SELECT doc_id, sum(tfidf) AS score FROM tfidf JOIN (SELECT unnest(['the', 'the', 'und']) AS term) USING (term) GROUP BY ALL
