-- uses: corpus_index_prefix
SELECT corpus_id, doc_id, sum(t.tfidf) AS score
FROM tfidf t JOIN (SELECT unnest(list_filter(string_split(lower(' The  LICENSE '), ' '), lambda x: x <> '')) AS term) q USING (term) GROUP BY ALL
