-- uses: corpus_index_prefix
SELECT corpus_id, doc_a, doc_b, jaccard AS jaccard_estimate FROM (
  SELECT a.corpus_id, a.doc_id AS doc_a, b.doc_id AS doc_b,
         count(*) / (any_value(sa.n) + any_value(sb.n) - count(*)) AS jaccard
  FROM counts a JOIN counts b ON a.corpus_id = b.corpus_id AND a.term = b.term AND a.doc_id < b.doc_id
  JOIN (SELECT corpus_id, doc_id, count(*) AS n FROM counts GROUP BY ALL) sa ON sa.corpus_id = a.corpus_id AND sa.doc_id = a.doc_id
  JOIN (SELECT corpus_id, doc_id, count(*) AS n FROM counts GROUP BY ALL) sb ON sb.corpus_id = b.corpus_id AND sb.doc_id = b.doc_id
  GROUP BY a.corpus_id, a.doc_id, b.doc_id)
WHERE jaccard >= 0.9
