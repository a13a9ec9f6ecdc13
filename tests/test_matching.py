"""Store branch and brand matching on small hand-made inputs."""

import pytest

from basketlens.functions.similarity import text_ratio
from basketlens.operators import brand_matching

# Invented chain locations for the tests.
LOCATIONS = [
    (1, "node", "Velmart", "", "", 50.85, 4.35, "Rue de la Loi", "", "1000", "Bruxelles", "Bruxelles", "", ""),
    (2, "node", "Velmart", "", "", 50.90, 4.40, "Mechelsesteenweg", "", "2000", "Antwerpen", "Antwerpen", "", ""),
    (3, "node", "Korvo", "", "", 50.87, 4.37, "Avenue Louise", "", "1050", "Bruxelles", "Bruxelles", "", ""),
    (4, "node", "Lidoro", "", "", 50.83, 4.33, "Naamsestraat", "", "3000", "Leuven", "Vlaams-Brabant", "", ""),
]

CASES = [
    ("Velmart", "Bruxelles", 1, 1.0),
    ("VELMART", "Bruxelles", 1, 1.0),
    ("Velmart", "Antwerpen", 2, 1.0),
    ("Aldan", "Bruxelles", None, 0.0),
    ("Velmart", "", None, 0.0),
    ("Velmart", None, None, 0.0),
    ("Velmart", "Antwerp", 2, 0.875),
    ("Velmart", "Mechelsestwg", 2, 0.857),
    ("Lidoro", "Leuven Naamsestr", 4, 0.914),
    ("Velmart", "Brussel", None, 0.0),
]


def test_text_ratio_matches_hand_values():
    assert text_ratio("gent", "genk") == 0.75
    assert text_ratio("tide", "diet") == 0.25
    assert text_ratio("diet", "tide") == 0.5


def _index(spark, vectors):
    return spark.createDataFrame(
        [(name, vec, False, "", "Maker") for name, vec in vectors],
        "brand_name string, embedding array<float>, is_private_label boolean, retailer_owner string, manufacturer string",
    )


def _match(spark, queries, index_vectors, threshold=0.95):
    brands = spark.createDataFrame([(q,) for q, _ in queries], "brand_name string")
    qv = spark.createDataFrame(queries, "brand_name string, vec array<float>")
    index = _index(spark, index_vectors)
    top = brand_matching.brand_top_k(qv, index)
    return {r.input_brand: r for r in brand_matching.match_brands(brands, top, index, threshold).collect()}


def test_brand_match_confidence_uses_the_unrounded_cosine(spark):
    # cos = 0.94996 shows as 0.95 but is below the threshold; cos = 0.95 exactly is confident.
    import math

    s = 0.94996
    queries = [("weak", [s, math.sqrt(1 - s * s)]), ("exact", [1.0, 0.0]), ("far", [0.0, 1.0])]
    out = _match(spark, queries, [("Brand", [1.0, 0.0])])
    assert out["exact"].is_confident and out["exact"].similarity == 1.0
    assert out["weak"].similarity == 0.95 and not out["weak"].is_confident
    assert out["far"].matched_brand == "Brand" and not out["far"].is_confident


def test_brand_without_vector_gets_defaults(spark):
    brands = spark.createDataFrame([("NoVector",)], "brand_name string")
    qv = spark.createDataFrame([], "brand_name string, vec array<float>")
    index = _index(spark, [("Brand", [1.0, 0.0])])
    top = brand_matching.brand_top_k(qv, index)
    (row,) = brand_matching.match_brands(brands, top, index).collect()
    assert tuple(row) == ("NoVector", "", 0.0, False, False, "", "")


def test_empty_input_gives_seven_columns(spark):
    brands = spark.createDataFrame([], "brand_name string")
    qv = spark.createDataFrame([], "brand_name string, vec array<float>")
    index = _index(spark, [("Brand", [1.0, 0.0])])
    out = brand_matching.match_brands(brands, brand_matching.brand_top_k(qv, index), index)
    assert out.count() == 0 and tuple(out.columns) == brand_matching.MATCH_COLUMNS


def test_top_k_matches_brute_force(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    q = rng.normal(size=(30, 8))
    ix = rng.normal(size=(25, 8))
    qv = spark.createDataFrame([(f"q{i}", q[i].tolist()) for i in range(30)], "brand_name string, vec array<float>")
    index = _index(spark, [(f"b{j:02d}", ix[j].tolist()) for j in range(25)])
    got = {(r.input_brand, r.rank): r.matched_brand for r in brand_matching.brand_top_k(qv, index, 3).collect()}
    qf = q.astype(np.float32).astype(np.float64)
    xf = ix.astype(np.float32).astype(np.float64)
    qn = qf / np.linalg.norm(qf, axis=1, keepdims=True)
    xn = xf / np.linalg.norm(xf, axis=1, keepdims=True)
    sims = qn @ xn.T
    for i in range(30):
        order = sorted(range(25), key=lambda j: (-sims[i, j], f"b{j:02d}"))[:3]
        for rank, j in enumerate(order, start=1):
            assert got[(f"q{i}", rank)] == f"b{j:02d}"


def test_approx_top_k_recall_against_exact(spark):
    from basketlens.plans.models import PanelModels
    from tests.helpers import data_dir

    models = PanelModels(spark, data_dir("sf0.01"))
    exact = {}
    for r in models.brand_top_k.collect():
        exact.setdefault(r.input_brand, {})[r.rank] = (r.matched_brand, r.similarity)
    found = {}
    for r in models.approx_brand_top_k.collect():
        found.setdefault(r.input_brand, {})[r.matched_brand] = r.similarity
    recall = [
        len({b for b, _ in ranks.values()} & set(found.get(q, {}))) / len(ranks) for q, ranks in exact.items()
    ]
    assert sum(recall) / len(recall) >= 0.9
    for q, ranks in exact.items():
        best, sim = ranks[1]
        if sim >= 0.95:
            assert best in found.get(q, {})
    exact_sims = {(r.input_brand, r.matched_brand): r.similarity for r in models.brand_top_k.collect()}
    for q, hits in found.items():
        assert len(hits) <= 3
        for b, s in hits.items():
            if (q, b) in exact_sims:
                assert abs(exact_sims[(q, b)] - s) < 1e-9


def test_bounded_ratio_agrees_with_the_full_ratio():
    import itertools

    from basketlens.functions.similarity import text_ratio_at_least

    # Made-up branch and product texts.
    words = ["gent", "genk", "antwerpen", "antwerp", "mechelsesteenweg", "mechelsestwg", "tide", "diet", "", "a"]
    for a, b in itertools.product(words, repeat=2):
        for t in (0.0, 0.5, 0.75, 0.9, 1.0):
            r = text_ratio(a, b)
            assert text_ratio_at_least(a, b, t) == (r if r >= t else None)
