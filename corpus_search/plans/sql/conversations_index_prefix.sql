-- Common table expressions for conversations: all rows of one conv_id form a document (DuckDB dialect).
WITH src AS (SELECT conv_id, regexp_replace(text, '^' || chr(65279), '') AS body FROM conversations),
line_arrays AS (
    SELECT conv_id, CASE WHEN body IS NULL OR body = '' THEN []::VARCHAR[]
        ELSE regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') END AS ls FROM src
),
line_rows AS (SELECT conv_id, unnest(ls) AS line FROM line_arrays),
token_rows AS (
    SELECT conv_id, unnest(regexp_extract_all(lower(line), '[\p{L}\p{Nd}_][\p{L}\p{Nd}_\p{Mn}]*|(?:^[ \t\x0B\f]*)?[^\p{L}\p{Nd}_ \t\x0B\f](?:[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_ \t\x0B\f])?(?:[ \t\x0B\f]+\z)?|^[ \t\x0B\f]+\z')) AS term
    FROM line_rows
),
counts AS (SELECT term, conv_id, count(*) AS cnt FROM token_rows GROUP BY ALL),
doc_freq AS (SELECT term, count(*) AS df FROM counts GROUP BY ALL),
n AS (SELECT count(DISTINCT conv_id) AS n_docs FROM conversations),
tfidf AS (
    SELECT c.term, c.conv_id, (1 + log10(c.cnt)) * log10(1 + n.n_docs // d.df) AS tfidf
    FROM counts c JOIN doc_freq d USING (term) CROSS JOIN n
)
