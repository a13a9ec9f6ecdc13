"""Near-duplicate documents by SimHash fingerprints found through Golay codes.

A document's 64-bit fingerprint has a bit set where more than half of its word
shingles' hashes have it. Two documents link when their fingerprints differ in
few bits; linked documents form groups.

Links are found without comparing all pairs. The fingerprint is cut into three
segments. The binary Golay code of length 23 is perfect: every word lies within
3 bits of exactly one codeword, and within 4 bits of at most six. Words that
differ in up to two bits share one of those six codewords; of words that differ
in one bit, the nearest codeword of either is among the six of the other. With
four differing bits over three segments, either one segment is equal and another
differs in at most two bits, or two segments differ in one bit each. So each
fingerprint gets a few keys per pair of segments, equal keys are joined, and the
join itself verifies the distance.

Only distinct fingerprints are joined, so copies of one text cost one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.graph import connected_components
from basketlens.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHINGLE_SEED = 42
#: First bit and number of bits of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the [23, 12] Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY_POLYNOMIAL = 0b110001110101
HASHES_AT_ONCE = 200_000


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, and a text with fewer
    words than a shingle counts as one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(last), HASHES_AT_ONCE):
        part = slice(at, at + HASHES_AT_ONCE)
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SHINGLE_SEED) for a, b in zip(starts[part], last[part])]
        octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(last), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash fingerprint of a text column."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return prints(text.cast("binary"))


def golay_remainder(words: np.ndarray) -> np.ndarray:
    """The 11-bit syndrome of 23-bit words."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
    return rest


@cache
def _nearby_errors() -> np.ndarray:
    """For each syndrome, the error patterns of weight up to 4, lightest first; a missing one is -1."""
    patterns = np.array([sum(1 << b for b in c) for n in range(5) for c in combinations(range(23), n)])
    table = np.full((2048, 6), -1, dtype=np.int64)
    filled = np.zeros(2048, dtype=int)
    for pattern, syndrome in zip(patterns.tolist(), golay_remainder(patterns).tolist()):
        table[syndrome, filled[syndrome]] = pattern
        filled[syndrome] += 1
    return table


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Per 23-bit word, the 12-bit indices of all codewords within 4 bits; the first is the nearest, -1 is none."""
    errors = _nearby_errors()[golay_remainder(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def segment_keys(prints: np.ndarray, right: bool) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` pairs of one side of the join for an array of fingerprints."""
    bits = prints.view(np.uint64)
    parts = [(bits >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    near = [codeword_indices(p) for p in parts]
    rows, keys = [], []

    def add(tag: int, high: np.ndarray, low: np.ndarray) -> None:
        found = np.broadcast_to((high >= 0) & (low >= 0), (len(prints), 6))
        made = np.broadcast_to((np.int64(tag) << 40) | (high << 12) | low, (len(prints), 6))
        rows.append(np.nonzero(found)[0])
        keys.append(made[found])

    for tag, (same, close) in enumerate(permutations(range(3), 2)):
        add(tag, parts[same][:, None], near[close])
    for tag, (a, b) in enumerate(combinations(range(3), 2), start=6):
        if right:
            add(tag, near[a], near[b][:, :1])
        else:
            add(tag, near[a][:, :1], near[b])
    return np.concatenate(rows), np.concatenate(keys)


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Distinct ``prints(fingerprint)`` to the pairs ``(src, dst)`` that differ in at most ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"three Golay segments find distances up to {MAX_DISTANCE}")

    def keyed(name: str, right: bool) -> DataFrame:
        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch.column(0).to_numpy()
                if len(values):
                    row, key = segment_keys(values, right)
                    yield pa.RecordBatch.from_arrays([pa.array(values[row]), pa.array(key)], names=[name, "key"])

        return prints.select("fingerprint").mapInArrow(keys, f"{name} long, key long")

    differing = F.bit_count(F.col("src").bitwiseXOR(F.col("dst")))
    # Each fingerprint has many keys, which Spark's size estimates miss: without the hint it may broadcast them.
    pairs = keyed("src", False).join(keyed("dst", True).hint("merge"), "key")
    return pairs.where((F.col("src") < F.col("dst")) & (differing <= max_distance)).select("src", "dst").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs(doc_id, text)`` to ``(doc_id, fingerprint, component_id)``, one row per document.

    ``component_id`` is the smallest ``doc_id`` reachable over links. Texts that
    are null, empty or blank all have fingerprint zero and so form one group. A
    null ``doc_id`` keeps its row and never names a group unless all its members
    lack an id. Repeated rows are kept; other columns are ignored; an empty table
    gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(
        F.col("doc_id").cast("long"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    ).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = fingerprint_links(distinct, max_distance).checkpoint()
    linked = links.select(F.explode(F.array("src", "dst")).alias("id"))
    groups = connected_components(linked, links).withColumnRenamed("id", "fingerprint")
    named = distinct.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` without near duplicates: of each group, the document with the smallest ``doc_id`` stays.

    All columns are returned. Repeated rows of one id and text leave one row.
    Rows without an id cannot be told apart, so each distinct text among them stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_kept_id"))
    survivors = docs.join(kept, F.col("doc_id") == F.col("_kept_id"), "left_semi")
    return survivors.unionByName(docs.where(F.col("doc_id").isNull())).dropDuplicates(["doc_id", "text"])
