"""Column expressions shared by the jobs: text cutting, weights and text formats."""
from corpus_search.functions.text import (
    LINE_BREAK,
    TOKEN,
    line_array,
    query_word_array,
    token_array,
)
from corpus_search.functions.weights import integer_idf, log_tf, real_idf

__all__ = [
    "LINE_BREAK", "TOKEN", "integer_idf", "line_array", "log_tf",
    
    "query_word_array", "real_idf", "token_array",
]
