-- uses: corpus_index_prefix
SELECT f.corpus_id, f.doc_id, f.n_files, f.n_lines, coalesce(t.n_tokens, 0) AS n_tokens, coalesce(t.n_terms, 0) AS n_terms
FROM (SELECT corpus_id, doc_id, count(*) AS n_files, sum(len(ls)) AS n_lines FROM line_arrays GROUP BY ALL) f
LEFT JOIN (SELECT corpus_id, doc_id, sum(cnt) AS n_tokens, count(*) AS n_terms FROM counts GROUP BY ALL) t
USING (corpus_id, doc_id)
