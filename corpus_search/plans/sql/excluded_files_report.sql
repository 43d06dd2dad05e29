-- uses: corpus_index_prefix
SELECT corpus_id, path, CASE WHEN change_kind = 'delete' THEN 'deleted'
    WHEN left(file_name, 1) IN ('.', '_') THEN 'hidden' WHEN content IS NULL THEN 'unreadable' ELSE 'empty' END AS reason
FROM latest WHERE change_kind = 'delete' OR left(file_name, 1) IN ('.', '_') OR content IS NULL OR content = ''
