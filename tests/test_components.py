"""Connected components: long chains, stars, repeats and odd links."""

import random

from corpus_search.operators.components import connected_components


def labels_of(spark, links, schema="a long, b long"):
    return {r.node: r.component for r in connected_components(spark.createDataFrame(links, schema)).collect()}


def test_long_shuffled_chain_is_one_component(spark):
    nodes = list(range(600))
    random.Random(3).shuffle(nodes)
    got = labels_of(spark, list(zip(nodes, nodes[1:])))
    assert got == {n: 0 for n in nodes}


def test_repeats_directions_self_links_and_nulls(spark):
    links = [(1, 2), (2, 1), (1, 2), (5, 5), (7, None), (None, None), (9, 8), (10, 9)]
    assert labels_of(spark, links) == {1: 1, 2: 1, 8: 8, 9: 8, 10: 8}


def test_hub_with_many_links(spark):
    assert labels_of(spark, [(500, n) for n in range(500)]) == {n: 0 for n in range(501)}


def test_no_links(spark):
    assert labels_of(spark, []) == {}


def test_components_stay_within_their_group(spark):
    links = spark.createDataFrame([("x", 1, 2), ("y", 2, 3)], "g string, a long, b long")
    got = {(r.g, r.node): r.component for r in connected_components(links, by=["g"]).collect()}
    assert got == {("x", 1): 1, ("x", 2): 1, ("y", 2): 2, ("y", 3): 2}
