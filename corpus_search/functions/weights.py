"""Term weights: log-scaled term frequency and inverse document frequency."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_tf(cnt: Column) -> Column:
    """1 + log10(cnt) for a positive count, else 0."""
    return F.when(cnt > 0, F.lit(1.0) + F.log10(cnt)).otherwise(F.lit(0.0))


def integer_idf(n_docs: str, df: str) -> Column:
    """log10(1 + (n_docs div df)): the quotient truncates to a whole number first.

    Every term found in more than half of the documents therefore gets log10(2).
    """
    return F.log10(F.lit(1) + F.expr(f"`{n_docs}` div `{df}`"))


def real_idf(n_docs: str, df: str) -> Column:
    """log10(1 + n_docs / df) with real division, for comparison with integer_idf."""
    return F.log10(F.lit(1.0) + F.col(n_docs).cast("double") / F.col(df))
