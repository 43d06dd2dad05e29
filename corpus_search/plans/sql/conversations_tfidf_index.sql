-- uses: conversations_index_prefix
SELECT term, conv_id, tfidf FROM tfidf
