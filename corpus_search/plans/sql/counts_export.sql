-- uses: corpus_index_prefix
SELECT corpus_id, row_number() OVER (PARTITION BY corpus_id ORDER BY term, doc_id) AS line_no,
 term || '#####' || doc_id || chr(9) || CAST(cnt AS VARCHAR) AS line,
 (starts_with(doc_id, '#') OR contains(doc_id, '#####') OR regexp_matches(doc_id, '[\t\r\n]') OR regexp_matches(term, '[\t\r\n]')) AS needs_escape
FROM counts
