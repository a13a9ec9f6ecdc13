"""Similarity groups match a brute-force computation over the same names and vectors."""

import itertools

import numpy as np

from basketlens.functions.similarity import text_ratio
from basketlens.operators.product_names import product_name_dedup_groups
from basketlens.operators.brand_matching import brand_variant_clusters
from basketlens.plans.models import PanelModels
from tests.helpers import data_dir


def _components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_product_name_groups_match_brute_force(spark):
    staged = PanelModels(spark, data_dir("odd")).stg_transactions
    got = {r.normalized_name: (r.group_key, r.group_size) for r in product_name_dedup_groups(staged).collect()}
    names = sorted(got)
    lower = {n: n.lower() for n in names}
    lnames = sorted(set(lower.values()))
    links = [
        (a, b) for a, b in itertools.combinations(lnames, 2)
        if a.split(" ", 1)[0] == b.split(" ", 1)[0] and text_ratio(a, b) >= 0.9
    ]
    comp = _components(lnames, links)
    groups = {}
    for n in names:
        groups.setdefault(comp[lower[n]], []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_brand_clusters_match_brute_force(spark):
    models = PanelModels(spark, data_dir("odd"))
    from basketlens.operators.lookups import raw_line_brands

    brands = raw_line_brands(models.receipt_lines)
    got = {r.brand_text: (r.cluster_key, r.cluster_size) for r in
           brand_variant_clusters(brands, models.brand_vectors, models.brand_master).collect()}
    vec = {r.text: np.asarray(r.embedding, dtype=np.float64) for r in models.brand_vectors.collect()}
    texts = sorted({r.brand_name for r in brands.collect()} & set(vec))
    unit = {t: vec[t] / np.linalg.norm(vec[t]) for t in texts}
    links = [(a, b) for a, b in itertools.combinations(texts, 2) if float(unit[a] @ unit[b]) >= 0.95]
    comp = _components(texts, links)
    curated = {r.master_brand for r in models.brand_master.collect()}
    groups = {}
    for t in texts:
        groups.setdefault(comp[t], []).append(t)
    expected = {}
    for g in groups.values():
        key = min([t for t in g if t in curated], default=min(g))
        for t in g:
            expected[t] = (key, len(g))
    assert got == expected
