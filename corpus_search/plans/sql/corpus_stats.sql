-- uses: corpus_index_prefix
SELECT s.corpus_id, s.n_docs, coalesce(c.n_docs_with_tokens, 0) AS n_docs_with_tokens,
 coalesce(c.n_tokens, 0) AS n_tokens, coalesce(c.n_postings, 0) AS n_postings, coalesce(c.n_terms, 0) AS n_terms
FROM sizes s LEFT JOIN (SELECT corpus_id, count(DISTINCT doc_id) AS n_docs_with_tokens, sum(cnt) AS n_tokens,
 count(*) AS n_postings, count(DISTINCT term) AS n_terms FROM counts GROUP BY ALL) c USING (corpus_id)
