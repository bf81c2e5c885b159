from showmetrics.operators.components import connected_components


def test_long_chain_star_and_odd_edges(spark):
    chain = [(i, i + 1) for i in range(100, 300)]
    star = [(1000, i) for i in range(900, 1100)]
    odd = [(5, 5), (None, 7), (8, None), (20, 10), (10, 20), (20, 10)]
    edges = spark.createDataFrame(chain + star + odd, "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    expected = {i: 100 for i in range(100, 301)} | {i: 900 for i in range(900, 1100)} | {10: 10, 20: 10}
    assert found == expected


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
