-- uses: corpus_index_prefix
SELECT corpus_id, file_name, count(*) AS n_paths, sum(coalesce(size_bytes, 0)) AS total_bytes
FROM kept GROUP BY ALL HAVING count(*) >= 2
