-- uses: tf_lines_prefix
SELECT p.export_id, p.term, p.doc_id, p.tf * log10(1 + n.n // d.df) AS tfidf
FROM postings p JOIN (SELECT export_id, term, count(*) AS df FROM postings GROUP BY ALL) d USING (export_id, term)
JOIN (SELECT export_id, count(DISTINCT doc_id) AS n FROM postings GROUP BY ALL) n USING (export_id)
