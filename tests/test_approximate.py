"""Sketch-based queries stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from basketlens.functions.text import is_filled
from basketlens.operators.ann import approx_top_k
from basketlens.operators.approximate import approx_brand_reach, approx_reference_prices
from basketlens.operators.metrics import reference_price_lines
from basketlens.plans.models import PanelModels
from basketlens.session import output_path
from tests.helpers import data_dir, rows_of


def test_brand_reach_within_five_percent_and_exact_when_small(spark):
    enriched = PanelModels(spark, data_dir("sf0.01")).enriched_transactions
    approx = approx_brand_reach(enriched)
    exact = (
        enriched.where(is_filled("brand_name"))
        .groupBy("year_month", "brand_name")
        .agg(F.count_distinct("user_key").alias("n"), F.count(F.lit(1)).alias("lines"))
    )
    joined = approx.join(exact, [approx.year_month.eqNullSafe(exact.year_month), approx.brand_name == exact.brand_name])
    assert joined.count() == exact.count() == approx.count()
    for r in joined.collect():
        assert r.line_count == r.lines
        if r.n < 100:
            assert r.approx_buyers == r.n
        else:
            assert abs(r.approx_buyers - r.n) <= 0.05 * r.n


def test_reference_price_sketches_respect_the_rank_bound(spark):
    fact = PanelModels(spark, data_dir("sf0.01")).fact_transactions
    approx = {
        (r.brand_name, r.store_name, r.granular_category): r for r in approx_reference_prices(fact).collect()
    }
    prices = {}
    for r in reference_price_lines(fact).select("brand_name", "store_name", "granular_category", "unit_price").collect():
        prices.setdefault((r.brand_name, r.store_name, r.granular_category), []).append(r.unit_price)
    groups = {k: sorted(v) for k, v in prices.items() if len(v) >= 3}
    assert set(approx) == set(groups)
    for key, values in groups.items():
        row, n = approx[key], len(values)
        assert row.observation_count == n
        assert abs(row.avg_unit_price - sum(values) / n) < 1e-9
        for q, got in ((0.5, row.approx_median_unit_price), (0.9, row.approx_p90_unit_price)):
            slack = max(1, math.ceil(0.01 * n))
            target = q * (n - 1)
            lo = values[max(0, math.floor(target) - slack)]
            hi = values[min(n - 1, math.ceil(target) + slack)]
            assert lo <= got <= hi, (key, q, got, lo, hi)


def test_brand_encoder_uses_known_vectors_and_fills_the_rest(spark):
    import numpy as np

    from basketlens.operators.encoder import DIMENSIONS, encode_brands

    known = spark.createDataFrame([("Velo", [1.0] + [0.0] * (DIMENSIONS - 1))], "text string, embedding array<float>")
    # Made-up brand strings, one unknown to the vector table.
    texts = spark.createDataFrame([("Velo",), ("Velo",), ("Unknown Brand",), (None,)], "text string")
    rows = {r.text: r for r in encode_brands(texts, known).collect()}
    assert set(rows) == {"Velo", "Unknown Brand"}
    assert rows["Velo"].source == "vector_table" and rows["Velo"].embedding[0] == 1.0
    v = np.asarray(rows["Unknown Brand"].embedding, dtype=np.float64)
    assert rows["Unknown Brand"].source == "hashed_ngrams" and len(v) == DIMENSIONS
    assert abs(np.linalg.norm(v) - 1.0) < 1e-5
    again = {r.text: r for r in encode_brands(texts, known).collect()}
    assert again["Unknown Brand"].embedding == rows["Unknown Brand"].embedding


def test_search_in_an_empty_index_finds_nothing(spark):
    texts = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0])], "id string, vec array<float>")
    found = approx_top_k(texts, texts.limit(0))
    assert found.collect() == []
    assert found.dtypes == approx_top_k(texts, texts, n_lists=2).dtypes


def test_search_in_small_blocks_finds_the_same(spark):
    # Made-up vectors: points on a circle, so neighbours are known and distinct.
    points = [(f"p{i:03d}", [math.cos(i * i / 90), math.sin(i * i / 90)]) for i in range(60)]
    vectors = spark.createDataFrame(points, "id string, vec array<float>")
    whole = approx_top_k(vectors, vectors, n_lists=3, probe_share=1.0).toPandas()
    blocks = approx_top_k(vectors, vectors, n_lists=3, probe_share=1.0, block_rows=7).toPandas()
    assert len(whole) == 180
    assert rows_of(whole) == rows_of(blocks)


def test_a_given_encoder_serves_index_and_queries(spark):
    def letters(texts):
        """A made-up encoder: how often each letter occurs, case ignored."""
        return [[float(t.lower().count(c)) for c in "abcdefghijklmnopqrstuvwxyz"] for t in texts]

    models = PanelModels(spark, data_dir("odd"))
    stored = models.encode_brands_with(letters, output_path(spark, "test_letters"))
    assert {len(r.embedding) for r in stored.collect()} == {26}
    matches = models.brand_matches.where("is_confident").collect()
    assert matches
    for m in matches:
        a, b = letters([m.input_brand, m.matched_brand])
        cosine = sum(x * y for x, y in zip(a, b, strict=True)) / math.hypot(*a) / math.hypot(*b)
        assert cosine >= 0.95 - 1e-6
