-- uses: requests_prefix
SELECT query, n_requests, n_corpora FROM (
  SELECT query, count(*) AS n_requests, count(DISTINCT corpus_id) AS n_corpora, rank() OVER (ORDER BY count(*) DESC) AS rk
  FROM (SELECT request_id, corpus_id, string_agg(term, ' ' ORDER BY word_no) AS query FROM request_words GROUP BY ALL)
  GROUP BY query) WHERE rk <= 20
