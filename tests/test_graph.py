"""Connected components against hand-made graphs."""

from provender.operators.graph import bipartite_components, connected_components


def test_long_chain_and_odd_edges(spark):
    chain = [(i, i + 1) for i in range(1, 150)]
    edges = spark.createDataFrame([*chain, (500, 400), (400, 500), (7, 7), (900, 900), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert got == {**{i: 1 for i in range(1, 151)}, 400: 400, 500: 400}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_browsers_shared_in_a_chain_are_one_identity(spark):
    pairs = [(f"t{i}", c) for i in range(120) for c in (i, i + 1)] + [("lone", 999)]
    lefts, rights = bipartite_components(spark.createDataFrame(pairs, "token string, customer long"), "token", "customer")
    assert {r.label for r in lefts.collect() if r.token != "lone"} == {0}
    assert {r.customer: r.label for r in rights.collect()} == {**{i: 0 for i in range(121)}, 999: 999}
