"""DataFrame operators: tokenizing, counting, weighting, searching, ranking and analysis."""
