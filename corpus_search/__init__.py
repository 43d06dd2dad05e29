"""Term statistics and ranked keyword search over text corpora, built on Spark DataFrames.

The package turns raw text (corpus listing tables, text folders or document tables) into term
counts, log-scaled term frequencies, document frequencies and a TF-IDF index, answers keyword
queries against that index and ranks the results. Every step is a lazy DataFrame transformation
made of Spark's built-in expressions, so Catalyst plans it and the cluster runs it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
