"""Connected components of a graph given as a table of links.

Star contraction: every round points the neighbours of each node at the smallest node among
them, first those above the node and then those below it, until every node hangs directly on
the smallest node of its component. Chains shrink to a fraction of their length each round, so
a chain of any length ends after a number of rounds that grows with its logarithm. Links are only
aggregated and joined, never gathered, so a node with very many links costs no more than the
same links spread over many nodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_search.sources.storage import store_stage


def _signature(links: DataFrame, columns: Sequence[str]) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))).first()
    return tuple(row)


def _smallest(links: DataFrame, by: Sequence[str], key: str, other: str) -> DataFrame:
    # Stored before it is joined: a join over two stored tables is one whose very common keys
    # adaptive execution can split.
    return store_stage(links.groupBy(*by, key).agg(F.min(other).alias(other))
                       .select(*by, key, F.least(other, key).alias("_least")), "components")


def connected_components(links: DataFrame, a: str = "a", b: str = "b", by: Sequence[str] = ()) -> DataFrame:
    """``by..., node, component`` for every node that has a link to another node.

    ``component`` is the smallest node reachable through links (within the same ``by`` values).
    Links may repeat, run either way or join a node to itself; links with a null end are
    ignored. Runs until nothing changes; each round is stored under the shared checkpoint folder.
    """
    by = list(by)
    pairs = store_stage(
        links.where(F.col(a) != F.col(b))
        .select(*by, F.greatest(a, b).alias("_high"), F.least(a, b).alias("_low")).distinct(), "components")
    before = _signature(pairs, [*by, "_high", "_low"])
    while before[0]:
        both = pairs.unionByName(pairs.select(*by, F.col("_low").alias("_high"), F.col("_high").alias("_low")))
        upper = store_stage(
            both.join(_smallest(both, by, "_high", "_low"), [*by, "_high"]).where(F.col("_low") > F.col("_high"))
            .select(*by, F.col("_low").alias("_high"), F.col("_least").alias("_low")).distinct(), "components")
        least = _smallest(upper, by, "_high", "_low")
        lower = (upper.join(least, [*by, "_high"]).where(F.col("_low") != F.col("_least"))
                 .select(*by, F.col("_low").alias("_high"), F.col("_least").alias("_low")))
        pairs = store_stage(lower.unionByName(least.withColumnRenamed("_least", "_low")).distinct(), "components")
        after = _signature(pairs, [*by, "_high", "_low"])
        if after == before:
            break
        before = after
    children = pairs.select(*by, F.col("_high").alias("node"), F.col("_low").alias("component"))
    roots = pairs.select(*by, F.col("_low").alias("node"), F.col("_low").alias("component")).distinct()
    return children.unionByName(roots)
