-- uses: corpus_index_prefix
SELECT term, doc_id, (1 + log10(cnt)) * log10(1 + n // df) AS tfidf FROM (
  SELECT term, doc_id, count(*) AS cnt FROM token_rows WHERE corpus_id IN (2, 3) GROUP BY ALL) c
JOIN (SELECT term, count(DISTINCT doc_id) AS df FROM token_rows WHERE corpus_id IN (2, 3) GROUP BY ALL) USING (term)
CROSS JOIN (SELECT count(DISTINCT doc_id) AS n FROM kept WHERE corpus_id IN (2, 3))
