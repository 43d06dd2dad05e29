-- uses: corpus_index_prefix
SELECT corpus_id, doc_id, min(doc_id) OVER (PARTITION BY corpus_id, sig) AS group_id,
  count(*) OVER (PARTITION BY corpus_id, sig) AS group_size
FROM (SELECT corpus_id, doc_id, list(term || chr(1) || CAST(cnt AS VARCHAR) ORDER BY term) AS sig FROM counts GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY corpus_id, sig) >= 2
