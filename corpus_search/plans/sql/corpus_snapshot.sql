-- uses: corpus_index_prefix
SELECT corpus_id, path, file_name, version_id, size_bytes, modified_at, content IS NULL AS content_missing FROM kept
