-- Common table expressions for the request log: distinct requests and their words (DuckDB dialect).
WITH requests AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM search_requests) WHERE rn = 1
),
request_words AS (
    SELECT request_id, corpus_id, unnest(ws) AS term, generate_subscripts(ws, 1) AS word_no
    FROM (SELECT request_id, corpus_id, list_filter(string_split(lower(query_text), ' '), lambda x: x <> '') AS ws
          FROM requests WHERE query_text IS NOT NULL)
)
