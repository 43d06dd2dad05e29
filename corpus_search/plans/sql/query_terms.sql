-- uses: requests_prefix
SELECT request_id, word_no, term FROM request_words
