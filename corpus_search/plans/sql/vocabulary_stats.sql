-- uses: corpus_index_prefix
SELECT i.corpus_id, i.term, c.cf, i.df, i.idf FROM idf i
JOIN (SELECT corpus_id, term, sum(cnt) AS cf FROM counts GROUP BY ALL) c USING (corpus_id, term)
