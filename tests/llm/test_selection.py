"""Hard negatives, language identification and resampling, on rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.llm import hard_negatives, importance
from basketlens.llm.hard_negatives import SubsetSums, bit_planes, mine_hard_negatives, whole_numbers
from basketlens.llm.importance import BucketOf, ngram_buckets, resample
from basketlens.llm.language import fit_languages, identify_languages


def test_subset_sums_give_inner_products():
    rng = np.random.default_rng(3)
    for size, largest in ((1, 3), (8, 256), (20, 70_000)):
        a, b = (rng.integers(-largest, largest, (n, size)) for n in (5, 9))
        planes = largest.bit_length() + 1
        assert (whole_numbers(bit_planes(b, planes))[:, :size] == b).all()
        tables = SubsetSums(whole_numbers(bit_planes(a, planes)))
        assert (tables.scores(bit_planes(b, planes)) == a @ b.T).all()


def _hard_negatives_one_by_one(rows, is_anchor, k=5):
    numbers = {i: (np.floor(np.array(v, dtype=np.float64) * 256).astype(int), label) for i, v, label in rows}
    found = []
    for anchor in filter(is_anchor, numbers):
        own, label = numbers[anchor]
        others = [(-int(own @ v), i, own_label) for i, (v, own_label) in numbers.items() if i != anchor and len(v) == len(own)]
        for positive, i, _ in sorted(o for o in others if o[2] == label)[:k]:
            hard = sorted(o for o in others if o[2] != label and 80 * -positive <= 100 * -o[0] <= 100 * -positive)
            found += [(anchor, i, rank, j, -positive, -s) for rank, (s, j, _) in enumerate(hard[:k], start=1)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 7)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 3)
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_TASK", 40)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(250, 11)).astype(np.float32)
    vectors[60:120] = vectors[5] + rng.normal(size=(60, 11)).astype(np.float32) * 0.05
    vectors[130:150] = vectors[10]
    rows = [(i, v.tolist(), 0 if i < 150 and i % 3 else i % 4) for i, v in enumerate(vectors)]
    short = [(300, [1.0, 0.5], 1), (301, [1.0, 0.25], 1), (302, [1.0, 0.2], 2)]
    nan, infinite = float("nan"), float("inf")
    odd = [
        (400, None, 1), (410, [1.0] * 11, None), (420, [nan] * 11, 1), (430, [None] + [1.0] * 10, 1),
        (440, [infinite] * 11, 1), (450, [], 1), (None, [1.0] * 11, 1), rows[20], rows[21],
    ]
    table = spark.createDataFrame(
        [(*r, 0) for r in rows + short + odd], "vec_id long, embedding array<float>, label int, rank int"
    )
    got = sorted(tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect())
    assert got == _hard_negatives_one_by_one(rows + short, lambda i: i % 10 == 0)
    assert len({r[0] for r in got}) > 10 and any(r[0] == 300 for r in got)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    with pytest.raises(ValueError):
        mine_hard_negatives(spark.createDataFrame([(1, [1e30], 1)], "vec_id long, embedding array<double>, label int"), F.lit(True))


SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "er", "ung", "ein"], "cc": ["eau", "que", "oi", "les"]}


def test_languages_of_new_words(spark):
    rng = random.Random(5)

    def text(lang: str, words: int) -> str:
        return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(words)).title() + "."

    learned = [(i, text(lang, 60), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    odd = [(900, None, "aa"), (901, "kalo", None), (902, "", "bb"), (None, text("bb", 5), "bb"), learned[0]]
    model = fit_languages(spark.createDataFrame(learned + odd, "doc_id long, text string, lang string"))
    new = [(i, text(lang, 30), lang) for i, lang in enumerate(list(SYLLABLES) * 10)]
    mixed = text("aa", 50) + text("bb", 50)
    strange = [None, "", "12 + 3 = 15!", "!?" * 50_000, "ka" * 200_000, mixed, "漢字"]
    rows = new + [(100 + i, t, "zz") for i, t in enumerate(strange)] + [new[0]]
    got = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, score string"), model)
    assert got.columns == ["doc_id", "text", "lang_pred", "score"]
    found = {r.doc_id: (r.lang_pred, r.score) for r in got.collect()}
    assert got.count() == len(rows) and all(0 <= s <= 1 for _, s in found.values())
    assert [found[i][0] for i, *_ in new] == [lang for *_, lang in new]
    assert [found[100 + i][0] for i in range(5)] == ["und"] * 4 + ["aa"]
    assert found[105][1] < min(found[i][1] for i, *_ in new)
    nothing = fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in identify_languages(got.select("doc_id", "text"), nothing).collect()} == {"und"}


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _features(text: str | None, longest: int) -> tuple[list[str], int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text or ""))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_one_by_one(spark, monkeypatch, longest):
    monkeypatch.setattr(importance, "BYTES_AT_ONCE", 400)
    rng = random.Random(7)
    words = ["Alpha", "beta", "gämma", "d3lta", "İx", "omega", "end-of", "漢字"]
    docs = [(i, " ".join(rng.choices(words[i % 5:], k=rng.randint(0, 40)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "a\x00b\nc" * 300), (303, "!?"), docs[7], docs[7]]
    target = ["omega omega beta", None, "", "d3lta Omega"]
    buckets = 50

    def counts(texts):
        found = np.zeros(buckets, dtype=int)
        for t in texts:
            for f in _features(t, longest)[0]:
                found[zlib.crc32(f.encode()) % buckets] += 1
        return found

    s, t = counts(text for _, text in docs), counts(target)
    gains = [math.floor(1000 * math.log((b + 1) * (s.sum() + buckets) / ((a + 1) * (t.sum() + buckets)))) for a, b in zip(s, t)]
    expected = []
    for doc, text in docs:
        own, n_words = _features(text, longest)
        weight = sum(gains[zlib.crc32(f.encode()) % buckets] for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        expected.append([doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words])
    eligible = sorted((-e[3], e[0]) for e in expected if e[4] >= 20)
    rank = {}
    for place, (_, doc) in enumerate(eligible[: len(eligible) * 30 // 100], start=1):
        rank.setdefault(doc, []).append(place)
    want = sorted((*e[:4], (rank[e[0]].pop(0) if rank.get(e[0]) else 0)) for e in expected)

    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(3)
    goal = spark.createDataFrame([(x,) for x in target], "text string")
    got = resample(table, goal, share_percent=30, longest=longest, buckets=buckets)
    assert sorted((*tuple(r)[:4], r["rank"] or 0) for r in got.collect()) == want
    assert resample(table.limit(0), goal).count() == 0
    assert resample(table, goal.limit(0)).count() == len(docs)


def test_no_ngram_crosses_documents():
    _, owners, words = ngram_buckets([b"a b", None, b"c", b"d e f"], 2, BucketOf(10))
    assert owners.tolist() == [0, 0, 2, 3, 3, 3, 0, 3, 3] and words.tolist() == [2, 0, 1, 3]
