-- uses: index_requests_prefix
SELECT a.corpus_id, a.term, a.n_requests, coalesce(d.df, 0) AS df
FROM (SELECT corpus_id, term, count(DISTINCT request_id) AS n_requests FROM request_words GROUP BY ALL) a
LEFT JOIN doc_freq d USING (corpus_id, term)
