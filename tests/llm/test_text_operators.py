"""Packing, placing, mixing, fingerprints and ordering, on texts made up for the tests."""

import gc
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketlens.llm import fingerprints, tokens
from basketlens.llm.mixing import leaf_budgets, mix, mixed_documents, word_count
from basketlens.llm.neighbours_in_order import with_next_text
from basketlens.llm.packing import binary_lengths, pack_documents
from basketlens.llm.sharding import claim_slots, place_documents
from basketlens.llm.tokens import WordTokenizer, tokenizer_file
from corpus_pipeline import mix_sources

DOCS = "doc_id long, text string, lang string, source string, shard string, row int"
TEXTS = [
    "The quick brown fox's 12 jumps!", "", None, " \n", "È ção <|endoftext|> x\u2003y", "word " * 5000, "a" * 300,
    "The Cat <|endoftext|> Sat.",
]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", "x", 1) for i, t in enumerate(texts)], DOCS)


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file()
    docs = _docs(spark, TEXTS)
    packed = pack_documents(docs.unionByName(docs.limit(1)), path).collect()
    whole = Tokenizer.from_file(path)
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in packed if p.doc_id == i), key=lambda p: (p.start, p.sequence_id))
        own = own[::2] if i == 0 else own
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), dtype="<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
        assert all(p.length == 2 ** p.bucket <= 2048 and p.doc_tokens == len(ids) and p.offset == 0 for p in own)
    assert len({p.sequence_id for p in packed}) == len(packed)
    assert pack_documents(docs.limit(0), path).count() == 0


def test_idle_workers_hold_no_words(spark):
    pack_documents(_docs(spark, ["some words"]).coalesce(1), tokenizer_file()).collect()

    def held(batches):
        found = [len(o._known) for o in gc.get_objects() if type(o) is WordTokenizer for _ in batches]
        yield pa.RecordBatch.from_pydict({"words": [sum(found)]})

    assert spark.range(1).coalesce(1).mapInArrow(held, "words long").head().words == 0


def test_common_words_stay_known_when_others_are_dropped(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 8)
    tokenizer, learned = WordTokenizer(tokenizer_file()), []
    learn = tokenizer._learn
    monkeypatch.setattr(tokenizer, "_learn", lambda words: (learned.append(words), learn(words)))
    for text in (b"the old red boat", b"the new green house", b"the last tall tree"):
        tokenizer.ids([text])
    assert [b"the" in words for words in learned] == [True, False, False]
    assert len(tokenizer._known) == 4


def test_binary_lengths():
    assert binary_lengths(2048 * 2 + 5) == [2048, 2048, 4, 1]
    assert binary_lengths(1) == [1]


def test_slots_are_even_and_stable():
    before = claim_slots([f"s{i}" for i in range(20)], 10_007)
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    after = claim_slots([f"s{i}" for i in range(21)], 10_007)
    assert np.mean(np.array(before) != np.array(after)) < 0.12
    with pytest.raises(ValueError):
        claim_slots(["a", "a"])
    with pytest.raises(ValueError):
        claim_slots(["a"], 10)


def test_placement_of_odd_rows(spark):
    names = ["a", "b", "c"]
    docs = _docs(spark, [str(i) for i in range(300)])
    odd = docs.limit(3).unionByName(docs.limit(200).withColumn("doc_id", F.lit(None).cast("long")))
    placed = place_documents(docs.unionByName(odd), names, size=101).collect()
    assert len(placed) == 503
    owners = claim_slots(names, 101)
    assert all(names[owners[r.slot]] == r.shard for r in placed)
    assert all(len({r.slot for r in placed if r.doc_id == i}) == 1 for i in range(3))
    assert len({r.shard for r in placed if r.doc_id is None}) == 3
    assert not [x for x in ("Python", "Arrow") if x in place_documents(docs, names)._jdf.queryExecution().toString()]


def test_shortages_go_to_siblings_first():
    supply = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    budgets = leaf_budgets(supply, {("a", "x"): 1.0, ("a", "y"): 1.0}, 200, 1)
    assert budgets == pytest.approx({("a", "x"): 10, ("a", "y"): 90, ("b", "z"): 100})
    scarce = leaf_budgets({("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 1000}, {}, 200, 2)
    assert scarce == pytest.approx({("a", "x"): 20, ("a", "y"): 40, ("b", "z"): 140})
    assert leaf_budgets(supply, {("a",): 0}, 200, 1)["b", "z"] == pytest.approx(200)


def test_mix_meets_budgets_with_seeded_prefixes(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(1, 9), *rng.choice([("en", "hot")] * 3 + [("de", "b"), (None, "c")]), "x", 1)
            for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = {("en",): 1, ("de",): 2, (None,): 1}
    got = mix(docs, ["lang", "source"], weights, budget_share=0.5, epochs=2).collect()
    assert len(got) == len(rows)
    total = sum(r.mix_tokens for r in got)
    supply, used = {}, {}
    for r in got:
        leaf = tuple(r.mix_leaf)
        supply[leaf] = supply.get(leaf, 0) + r.mix_tokens
        used[leaf] = used.get(leaf, 0) + r.mix_tokens * r.mix_copies
    budgets = leaf_budgets(supply, weights, total / 2, 2)
    assert all(0 <= used[leaf] - budgets[leaf] < 9 for leaf in budgets)
    again = {r.doc_id: r.mix_copies for r in mix(docs.repartition(7), ["lang", "source"], weights, 0.5, 2).collect()}
    assert again == {r.doc_id: r.mix_copies for r in got}
    kept = mixed_documents(docs, ["lang", "source"], weights, 0.5, 2)
    assert kept.columns == docs.columns and kept.count() == sum(r.mix_copies for r in got)
    assert mix(docs.limit(0), ["lang"], {}).count() == 0


def test_corpus_mixture_drops_only_what_the_weights_need(spark):
    docs = _docs(spark, [f"text {i} " * (i % 7 + 1) for i in range(300)])
    assert sorted(r.doc_id for r in mix_sources(spark, docs, "").collect()) == list(range(300))
    rare = F.when(F.col("doc_id") % 10 == 0, "src10").otherwise("src1")
    taken = mix_sources(spark, docs.withColumn("source", rare), "").groupBy("source").agg(
        F.sum(word_count(F.col("text"))).alias("n"), F.countDistinct("doc_id").alias("docs")
    )
    found = {r.source: r for r in taken.collect()}
    words = sum(2 * (i % 7 + 1) for i in range(300))
    assert found["src10"].docs == 30 and abs(found["src10"].n + found["src1"].n - words) < 20
    assert found["src10"].n == 4 * sum(2 * (i % 7 + 1) for i in range(0, 300, 10))


def test_next_text_wraps_around(spark, monkeypatch):
    monkeypatch.setattr("basketlens.llm.neighbours_in_order.DOCS_PER_RANGE", 3)
    ids = random.Random(2).sample(range(-10**12, 10**12), 40) + list(range(20))
    rows = [(i, f"t{i}", "en", "s", "x", 1) for i in ids] + [(None, "none", "en", "s", "x", 1)]
    got = {r.doc_id: r.next_text for r in with_next_text(spark.createDataFrame(rows, DOCS)).collect()}
    down = sorted(ids, reverse=True)
    assert got == {None: None, **{a: f"t{b}" for a, b in zip(down, down[1:] + down[:1])}}
    only = with_next_text(spark.createDataFrame([(1, None, "", "", "", 1)], DOCS)).collect()
    assert [(r.text, r.next_text) for r in only] == [("", "")]


def test_fingerprints_follow_the_weighted_vote(spark):
    docs = _docs(spark, ["aa bbb aa", "aa bbb  AA", None, "", "x " * 3000])
    got = {r.doc_id: r.fingerprint for r in fingerprints.add_fingerprints(docs, ["doc_id"]).collect()}
    hashes = {w: h % (1 << 64) for w, h in spark.createDataFrame([("aa",), ("bbb",)], "w string").select("w", F.xxhash64("w")).collect()}
    votes = [(hashes["aa"], 8), (hashes["bbb"], 9)]
    expected = sum(1 << b for b in range(64) if 2 * sum(w for h, w in votes if h >> b & 1) > 17)
    assert got[0] % (1 << 64) == got[1] % (1 << 64) == expected
    assert got[2] == got[3] == 0


def test_radius_search_equals_all_pairs(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(30)]
    values = base + [b ^ sum(1 << x for x in rng.sample(range(64), rng.randint(1, 5))) for b in base for _ in range(3)]
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    asked = prints.where("fingerprint % 2 = 0")
    got = {tuple(r) for r in fingerprints.within_radius(asked, prints).collect()}
    assert got == {(a, b) for a in signed if a % 2 == 0 for b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}


def test_tokenizer_folder_comes_from_the_environment(monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", "/somewhere")
    assert tokenizer_file() == os.path.join("/somewhere", "word_bpe_49k.json")
