"""Near duplicates and repeated passages against brute force, on texts made up for the tests."""

import random

import numpy as np
import xxhash

from basketlens.llm.simhash_dedup import (
    codeword_indices,
    fingerprint_links,
    golay_remainder,
    keep_one_per_group,
    near_duplicate_groups,
    segment_keys,
    simhash,
)
from basketlens.llm.suffix_arrays import common_prefixes, suffix_array
from basketlens.llm.suffix_dedup import find_anchors, remove_repeats, repeated_spans, repeated_windows

DOCS = "doc_id long, text string, fingerprint string, kept int"


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two  THREE\tfour\nfive six é"
    words = ["one", "two", "three", "four", "five", "six", "é"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(4)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(text.encode()) % (1 << 64) == expected
    assert simhash(b"Two Words") % (1 << 64) == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash(None) == simhash(b"") == simhash(b" \n\t") == 0


def test_every_word_has_one_codeword_within_three_bits():
    words = np.random.default_rng(1).integers(0, 1 << 23, 2000)
    near = codeword_indices(words)
    assert ((near >= 0).sum(axis=1) % 5 == 1).all()
    messages = np.arange(1 << 12)
    codewords = messages << 11 ^ golay_remainder(messages << 11)
    assert (codeword_indices(codewords ^ 0b100010000100000)[:, 0] == messages).all()


def test_fingerprints_up_to_four_bits_apart_share_a_key():
    rng = random.Random(2)
    values = np.array([rng.getrandbits(64) - (1 << 63) for _ in range(3000)], dtype=np.int64)
    flips = np.array([sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in values], dtype=np.uint64)
    others = (values.view(np.uint64) ^ flips).view(np.int64)
    left, right = segment_keys(values, False), segment_keys(others, True)
    rights = set(zip(right[0].tolist(), right[1].tolist()))
    met = {row for row, key in zip(*map(np.ndarray.tolist, left)) if (row, key) in rights}
    assert met == set(range(len(values)))


def test_links_equal_all_pairs_within_the_distance(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(40)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for p in prints for _ in range(4)]
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    found = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert {tuple(r) for r in found} == near and near


def test_groups_of_odd_rows(spark):
    text = _words(random.Random(4), 200)
    rows = [
        (5, text, "x", 1), (3, text.upper(), None, 1), (9, "", "x", 1), (8, None, "x", 1), (None, " ", "x", 1),
        (7, "alone here", "x", 1), (7, "alone here", "x", 1), (None, "no id at all", "x", 1),
    ]
    docs = spark.createDataFrame(rows, DOCS)
    groups = sorted(((r.doc_id or -1, r.component_id or -1) for r in near_duplicate_groups(docs).collect()))
    assert groups == [(-1, -1), (-1, 8), (3, 3), (5, 3), (7, 7), (7, 7), (8, 8), (9, 8)]
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, -1, 3, 7, 8]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_suffix_array_and_common_prefixes_match_sorting():
    rng = random.Random(5)
    for _ in range(200):
        data = bytes(rng.choices([0, 1, 97, 98], k=rng.randint(0, 50)))
        text = np.frombuffer(data, dtype=np.uint8)
        order = suffix_array(text)
        expected = sorted(range(len(data)), key=lambda i: data[i:])
        assert order.tolist() == expected
        for place, shared in list(enumerate(common_prefixes(text, order)))[1:]:
            a, b = data[expected[place - 1]:], data[expected[place]:]
            assert shared == next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _brute(rows, window):
    """Removed byte positions per document."""
    seen, removed = set(), []
    for _, text in rows:
        data, cut = (text or "").encode(), set()
        for i in range(len(data) - window + 1):
            piece = data[i:i + window]
            cut.update(range(i, i + window) if piece in seen else ())
            seen.add(piece)
        removed.append(cut)
    return removed


def _passage_rows():
    rng = random.Random(6)
    shared = [_words(rng, 20) for _ in range(6)]
    rows = [
        (i, " ".join(rng.choice(shared) if rng.random() < 0.5 else _words(rng, rng.randint(1, 25)) for _ in range(6)))
        for i in range(60)
    ]
    return [*rows, (60, "a" * 700), (61, "ab" * 400), (62, None), (63, ""), (64, rows[3][1]), (65, "é" * 90)]


def test_repeats_match_brute_force(spark):
    rows = _passage_rows()
    docs = spark.createDataFrame([(i, t, "own", 0) for i, t in rows], DOCS)
    cut = {r.doc_id: r for r in remove_repeats(docs, 70).collect()}
    for (i, text), removed in zip(rows, _brute(rows, 70)):
        data = (text or "").encode()
        assert bytes(cut[i].kept) == bytes(b for at, b in enumerate(data) if at not in removed), i
        assert (cut[i].n_bytes, cut[i].n_removed) == (len(data), len(removed))
        assert cut[i].n_spans == sum(at - 1 not in removed for at in removed)
    whole = remove_repeats(docs, 71, whole_characters=True).where("doc_id = 65").first()
    assert bytes(whole.kept).decode() and whole.n_removed % 2 == 0


def test_split_anchors_and_small_shards_change_nothing(spark):
    rows = _passage_rows()
    texts = spark.createDataFrame(
        [(i, 0, bytearray((t or "").encode())) for i, t in rows], "doc_order long, tie long, octets binary"
    )

    def covered(split_above):
        spans = repeated_spans(texts, 70, split_above).collect()
        return {(s.doc_order, at) for s in spans for at in range(s.start, s.end)}

    assert covered(20) == covered(1 << 30) == {(i, at) for (i, _), c in zip(rows, _brute(rows, 70)) for at in c}
    passages = [(t or "").encode() for _, t in rows if t and len(t) >= 40]
    one, many = (repeated_windows(passages, 40, size) for size in (1 << 20, 500))
    assert [a.tolist() for a in one] == [b.tolist() for b in many]


def test_rows_that_share_an_id(spark):
    text = _words(random.Random(7), 40)
    docs = spark.createDataFrame([(1, text, "", 0), (1, text, "", 0), (None, text, "", 0)], DOCS)
    assert sorted(r.n_removed for r in remove_repeats(docs).collect()) == [0, 0, len(text)]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_repeated_rows_in_one_partition_count_as_one_text(spark):
    rng = random.Random(8)
    shared = _words(rng, 30)
    rows = [(1, f"{_words(rng, 20)} {shared}"), (2, f"{shared} {_words(rng, 20)}"), (None, _words(rng, 40))]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in rows for _ in range(3)], DOCS).coalesce(1)
    cut = remove_repeats(docs).collect()
    assert len(cut) == 9
    for (i, text), removed in zip(rows, _brute(rows, 100)):
        kept = bytes(b for at, b in enumerate(text.encode()) if at not in removed)
        assert [bytes(r.kept) for r in cut if r.doc_id == i] == [kept] * 3


def test_every_window_belongs_to_one_run():
    texts = [t.encode() for _, t in _passage_rows() if t]
    joined = np.frombuffer(b"".join(texts), np.uint8)
    _, starts, sizes, _ = find_anchors(joined, np.cumsum([len(t) for t in texts]), 40)
    covered = [at for start, size in zip(starts, sizes) for at in range(start, start + size)]
    begins = np.cumsum([0, *map(len, texts)])
    assert covered == [b + i for b, t in zip(begins, texts) for i in range(len(t) - 39)]
