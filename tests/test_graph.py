import random

from basketlens.operators.graph import connected_components


def test_components_of_chains_cliques_and_loners(spark):
    rng = random.Random(1)
    ids = rng.sample(range(10**6), 400)
    chain, clique, loners = ids[:300], ids[300:330], ids[330:]
    pairs = list(zip(chain, chain[1:])) + [(a, b) for a in clique for b in clique] + [(loners[0], loners[0])]
    rng.shuffle(pairs)
    vertices = spark.createDataFrame([(i,) for i in ids], "id long")
    got = dict(connected_components(vertices, spark.createDataFrame(pairs, "src long, dst long")).collect())
    expected = {i: min(group) for group in (chain, clique) for i in group} | {i: i for i in loners}
    assert got == expected
    nothing = vertices.limit(0).selectExpr("id as src", "id as dst")
    assert dict(connected_components(vertices, nothing).collect()) == {i: i for i in ids}
