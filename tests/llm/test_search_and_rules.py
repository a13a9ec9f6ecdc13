"""Vector search, url rules, tool calls and toxicity, on rows made up for the tests."""

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.llm import vector_search
from basketlens.llm.tool_calls import canonical_json, link_tool_calls, schema_errors
from basketlens.llm.toxicity import fit_from_labels, score_documents, without_toxic
from basketlens.llm.url_filter import BloomFilter, Cascade, build_cascade, judge_urls
from basketlens.llm.vector_search import nearest


def test_nearest_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 7)
    monkeypatch.setattr(vector_search, "CANDIDATES_PER_TASK", 50)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 12)).astype(np.float32)
    vectors[100:180] = vectors[3]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [
        (1000, None, ""), (1001, [0.0] * 12, ""), (1002, [float("nan")] * 12, ""), (1003, [None] + [1.0] * 11, ""),
        (None, vectors[3].tolist(), ""), rows[0], (1004, [1.0, 2.0], ""),
    ]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    got = {}
    for r in nearest(table, F.col("vec_id") % 10 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    exact = vectors.astype(np.float64)
    norms = np.sqrt((exact * exact).sum(axis=1))
    assert set(got) == set(range(0, 300, 10))
    for q, found in got.items():
        scores = (exact * exact[q]).sum(axis=1) / (norms * norms[q])
        scores[q] = -9
        best = np.lexsort((np.arange(300), -scores))[:5]
        assert [(r, i) for r, i, _ in sorted(found)] == list(enumerate(best.tolist(), start=1))
        assert [s for *_, s in sorted(found)] == pytest.approx(scores[best].tolist(), abs=1e-14)
    assert nearest(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    few = nearest(table.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert len(few) == 2


def test_cascade_is_exact_for_its_universe(spark):
    rules = [f"r{i}" for i in range(500)]
    universe = spark.createDataFrame([(k,) for k in rules[:300] + [f"k{i}" for i in range(5000)]], "key string")
    keyed = universe.select("key", F.xxhash64("key").alias("key_hash"))
    cascade = build_cascade(keyed, rules)
    rows = keyed.toPandas()
    assert (cascade.test(rows["key_hash"].to_numpy()) == rows["key"].isin(rules)).all()
    assert len(cascade.levels) > 1
    assert not build_cascade(keyed, []).test(np.array([1, 2])).any()
    full = Cascade([BloomFilter(np.ones(64, dtype=bool), 0)])
    full.complete(np.arange(50), np.arange(50, 300))
    assert (full.test(np.arange(300)) == (np.arange(300) < 50)).all()


def test_longest_rule_wins(spark):
    cases = {
        "http://a.example.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://EXAMPLE.org/en/12?q#f": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "x://b.com/fr/?a://c.org/": ("b.com", "/fr/", "com/fr/", "allow"),
        "http://b.com/de/x": ("b.com", "/de/x", "com/de/", "block"),
        "http://www.pills.net/de/": ("www.pills.net", "/de/", None, "block"),
        "http://b.com/it": ("b.com", "/it", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*cases, *list(cases)[:1]])], "page_id long, url string, rule string")
    got = judge_urls(pages, ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1", "com/de/"], ["pills.net"])
    found = [tuple(r)[1:] for r in got.orderBy("page_id").collect()]
    assert found == [*cases.values(), list(cases.values())[0]]
    assert judge_urls(pages.limit(0), ["org/"], []).count() == 0


SCHEMAS = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer", "maximum": 9}}}}
CALLS = "conv_id long, turn long, call_id string, tool string, arguments string, status int"
RESULTS = "conv_id long, turn long, call_id string, content string, step int"


def test_calls_meet_their_results_in_order(spark):
    calls = spark.createDataFrame([
        (1, 0, "c", "add", '{"a": {"$result": "b"}}', 0), (1, 2, "b", "add", '{"a": {"$result": "a"}}', 0),
        (1, 4, "a", "add", '{"b": "é", "a": 1.0}', 0), (1, 6, "x", "add", '{"a": {"$result": "y"}}', 0),
        (1, 8, "y", "add", '{"a": {"$result": "x"}}', 0), (2, 0, "a", "add", "{broken", 0), (2, 1, "a", "mul", "{}", 0),
        (2, 2, None, "add", '{"a": 11}', 0), (2, 3, "n", "add", None, 0),
    ], CALLS)
    results = spark.createDataFrame(
        [(1, 1, "c", "3", 0), (2, 5, "a", "second", 0), (2, 4, "a", "first", 0), (2, 6, "q", None, 0), (3, 1, None, "", 0)],
        RESULTS,
    )
    got = {(r.conv_id, r.call_id, r.call_turn): r for r in link_tool_calls(calls, results, SCHEMAS).collect()}
    assert len(got) == 11
    assert [got[1, c, t].step for c, t in (("a", 4), ("b", 2), ("c", 0))] == [0, 1, 2]
    assert got[1, "x", 6].status == got[1, "y", 8].status == "cyclic"
    assert got[1, "a", 4].exchange == '{"arguments":{"a":1,"b":"é"},"id":"a","name":"add","result":null}'
    assert json.loads(got[2, "a", 0].exchange)["result"] == "first" and got[2, "a", 0].errors == ["$: not JSON"]
    assert json.loads(got[2, "a", 1].exchange)["result"] == "second" and got[2, "a", 1].errors == ["unknown tool"]
    assert got[2, None, 2].status == "no_result" and got[2, None, 2].errors == ["$.a: out of range"]
    assert got[2, "q", None].status == got[3, None, None].status == "no_call"
    assert link_tool_calls(calls.limit(0), results.limit(0), SCHEMAS).count() == 0


def test_schema_errors():
    schema = {"type": "array", "items": {"type": ["string", "null"], "maxLength": 2}}
    assert schema_errors(["ab", None, "abc", True], schema) == ["$[2]: length out of range", "$[3]: not of type string or null"]
    assert schema_errors({"a": 1}, {"type": "object", "additionalProperties": False}) == ["$.a: unknown"]
    assert schema_errors(2, {"enum": [1, 2.0]}) == []
    assert canonical_json({"b": 1e3, "a": [True, None]}) == '{"a":[true,null],"b":1000}'


def test_offending_sentences_are_learnt_from_document_labels(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(200)]

    def text(toxic):
        sentences = [" ".join(rng.choices(words, k=8)) for _ in range(rng.randint(2, 12))]
        if toxic:
            sentences[rng.randrange(len(sentences))] += " " + rng.choice(["zzgrr", "zzgrrs", "qqbah"])
        return ". ".join(sentences)

    toxic = {i: int(i % 5 == 0) for i in range(1500)}
    rows = [(i, text(t), "x") for i, t in toxic.items()]
    odd = [(2000, None, ""), (2001, "", ""), (2002, "?! \n", ""), (None, "zzgrr", ""), (7, rows[7][1], "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame(
        [(i, t) for i, t in toxic.items() if i < 1000] + [(3, None), (None, 1), (4, 7)], "doc_id long, toxic int"
    )
    scorer = fit_from_labels(docs, labels)
    got = score_documents(docs, scorer).collect()
    assert len(got) == len(rows) + len(odd)
    held = [r for r in got if r.doc_id is not None and 1000 <= r.doc_id < 1500]
    assert np.mean([r.predicted == toxic[r.doc_id] for r in held]) > 0.97
    assert all("zzgrr" in s or "qqbah" in s for r in held if r.predicted and toxic[r.doc_id] for s in r.offending[:1])
    assert all(r.score == 0 and r.predicted == 0 for r in got if r.doc_id in (2000, 2001, 2002))
    left = without_toxic(docs, scorer)
    assert left.columns == docs.columns and left.count() == sum(1 - r.predicted for r in got)
    assert fit_from_labels(docs.limit(0), labels).bias < 0
