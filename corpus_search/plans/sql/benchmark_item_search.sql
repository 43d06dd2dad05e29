-- uses: documents_index_prefix
SELECT * FROM (
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 6) DESC, doc_id) AS position, doc_id, score
FROM (SELECT q.item_id, t.doc_id, sum(t.tfidf) AS score FROM tfidf t
      JOIN (SELECT item_id, unnest(list_filter(string_split(lower(text), ' '), lambda x: x <> '')) AS term FROM benchmark) q
      USING (term) GROUP BY ALL)) WHERE position <= 10
