"""Input that is far from ordinary text, and the whole pipeline; all rows are made up for the tests."""

import hashlib
import json
import sys
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketlens.llm import queries
from basketlens.llm.mixing import mix
from basketlens.llm.tokens import CLOSING_MARKS, WordTokenizer, tokenizer_file
from basketlens.llm.tool_calls import link_tool_calls
from basketlens.llm.url_filter import judge_urls


def test_letters_before_closing_marks_keep_their_ids():
    from tokenizers import Tokenizer

    letters = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isalpha()]
    changed = [c for c in letters if unicodedata.normalize("NFC", c).lower() != c]
    words = [f"a{c}." for c in letters[::9]] + [f"{c}{mark}" for c in changed for mark in CLOSING_MARKS.decode()]
    whole = Tokenizer.from_file(tokenizer_file()).encode_batch_fast(words, add_special_tokens=False)
    got = WordTokenizer(tokenizer_file()).ids([w.encode() for w in words])
    assert [w for w, a, b in zip(words, got, whole) if a.tolist() != b.ids] == []


def test_documents_without_words_stay_in_the_mixture(spark):
    rows = [(i, text, source, i * 7, "x") for i, (text, source) in enumerate(
        [("one two", "a"), ("three", "a"), ("", "b"), (None, "b"), (" \n", "c"), ("four", "d"), ("", "d")]
    )]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _place long, _leaf string")
    got = {r.doc_id: r for r in mix(docs, ["source"], {("c",): 0}).collect()}
    assert {i: r.mix_copies for i, r in got.items()} == {0: 1, 1: 1, 2: 1, 3: 1, 4: 0, 5: 1, 6: 1}
    assert [(got[i]["_place"], got[i]["_leaf"]) for i in range(7)] == [(i * 7, "x") for i in range(7)]


def test_calls_with_odd_arguments(spark):
    odd = ['{"a": "\\ud800"}', '{"a": ' + "9" * 400 + "}", '{"a": 1e400}', '{"a": 2.5}']
    calls = spark.createDataFrame(
        [(1, i, f"c{i}", "t", a) for i, a in enumerate(odd)], "conv_id long, turn long, call_id string, tool string, arguments string"
    )
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    schema = {"t": {"type": "object", "properties": {"a": {"type": "integer"}}}}
    got = {r.call_turn: r for r in link_tool_calls(calls, results, schema).collect()}
    assert [got[i].errors for i in range(4)] == [["$: not JSON"], [], ["$: not JSON"], ["$.a: not of type integer"]]
    assert json.loads(got[1].exchange)["arguments"] == {"a": int("9" * 400)}


def test_hosts_of_very_many_labels(spark):
    host = "a." * 20_000 + "pills.example.net"
    pages = spark.createDataFrame([(1, f"http://{host}/x"), (2, f"http://{host}.org/es/")], "page_id long, url string")
    got = judge_urls(pages, ["org/"], ["net.org/es/"], ["pills.example.net"]).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [(None, "block"), ("net.org/es/", "block")]


def test_fingerprints_of_edited_texts_for_ids_far_apart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("basketlens.llm.neighbours_in_order.DOCS_PER_RANGE", 4)
    ids = [-(2**63), 2**63 - 1, 0, *range(100, 140), 2**62]
    texts = {i: f"text {n} é " * (n % 5) if n % 7 else None for n, i in enumerate(ids)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.fingerprint_stability(spark, str(tmp_path)).collect()}
    down = sorted(ids, reverse=True)
    own = {i: int(r.fingerprint, 16) for i, r in got.items()}
    assert set(got) == set(ids)
    for i, following in zip(down, down[1:] + down[:1]):
        text, after = texts[i] or "", texts[following] or ""
        edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
        assert got[i].near_next == pytest.approx(1 - (own[i] ^ own[following]).bit_count() / 64)
        assert got[i].near_edited == pytest.approx(1 - (own[i] ^ int(got[i].edited_fingerprint, 16)).bit_count() / 64)


def test_whole_pipeline(spark, tmp_path):
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefghijklmnop"), 5)) for _ in range(400)]

    def text(n: int) -> str:
        return " ".join(rng.choice(words, n)) + "."

    passage = text(60)
    rows = [(i, f"{text(80)} {passage if i % 10 == 0 else ''} {text(30)}", "en", f"src{i % 3}") for i in range(120)]
    rows += [(200, rows[1][1], "en", "src1"), (201, None, None, None), (202, "", "en", "empty"), (203, text(30) + " zzgrr.", "en", "src1")]
    rows += [(300 + i, text(40) + " zzgrr " + text(3), "en", "src2") for i in range(40)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(r[0], 1, int("zzgrr" in (r[1] or ""))) for r in rows], "doc_id long, quality int, toxic int")
    for folder, of in (("full", docs), ("none", docs.limit(0))):
        of.write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/full")
    left = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert left >= set(range(120)) - {1} and not left & set(range(300, 340)) and len(left & {1, 200}) == 1
    assert len(left & {201, 202}) == 1  # texts without words are near duplicates of one another
    ids = {r.doc_id: r.doc_tokens for r in packed.groupBy("doc_id").agg(F.first("doc_tokens").alias("doc_tokens")).collect()}
    assert ids[0] > 1.2 * ids[10]
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
