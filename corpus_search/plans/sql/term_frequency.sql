-- uses: corpus_index_prefix
SELECT corpus_id, term, doc_id, 1 + log10(cnt) AS tf FROM counts
