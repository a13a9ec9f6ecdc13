"""Choosing documents that resemble a target, by importance resampling over hashed n-grams.

Every n-gram of words falls into a bucket. A bucket gains weight with its share of
the target's n-grams and loses weight with its share of the corpus's. A document's
weight is the mean over its n-grams; with Gumbel noise added, the highest scores
are a weighted sample without replacement.

Texts are read a batch at a time: joined with a separator between them, so that one
pass of a regular expression finds all words of the batch. Where each word starts
tells its document, and with it which n-grams would reach into the next one.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import checkpoint_root

BUCKETS = 10_000
SHARE_PERCENT = 10
LEAST_WORDS = 20
SEED = 2024
#: Texts are joined up to about this many bytes.
BYTES_AT_ONCE = 4 << 20
REMEMBERED_NGRAMS = 300_000
LONGEST_REMEMBERED = 64
SEPARATOR = b"\n"
#: Digits, lower-case letters and all bytes of characters beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class BucketOf(dict):
    """The bucket of every n-gram seen, found on first sight."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, ngram: bytes) -> int:
        found = zlib.crc32(ngram) % self.buckets
        if len(ngram) <= LONGEST_REMEMBERED:
            self[ngram] = found
        return found


def ngram_buckets(texts: list[bytes | None], longest: int, known: BucketOf) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and document of each n-gram of 1 to ``longest`` words, and each document's number of words."""
    if len(known) > REMEMBERED_NGRAMS:
        known.clear()
    texts = [t or b"" for t in texts]
    ends = np.cumsum([len(t) + len(SEPARATOR) for t in texts])
    found = [(m.start(), m[0]) for m in WORD.finditer(SEPARATOR.join(texts).lower())]
    words = [w for _, w in found]
    owner = np.searchsorted(ends, np.fromiter((at for at, _ in found), np.int64, len(found)), side="right")
    buckets, owners = [], []
    for size in range(1, longest + 1):
        inside = owner[size - 1:] == owner[: max(0, len(owner) - size + 1)]
        ngrams = words if size == 1 else map(b" ".join, zip(*(words[i:] for i in range(size))))
        of_size = np.fromiter(map(known.__getitem__, ngrams), np.int64, len(inside))
        buckets.append(of_size[inside])
        owners.append(owner[size - 1:][inside])
    return np.concatenate(buckets), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def _joined_batches(texts: pa.Array) -> Iterator[list[bytes | None]]:
    """Texts in lists of about ``BYTES_AT_ONCE``, or single longer ones."""
    some, size = [], 0
    for text in texts:
        text = text.as_py()
        if some and size + len(text or b"") > BYTES_AT_ONCE:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text or b"")
    if some:
        yield some


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """How many n-grams of all ``text`` values fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = BucketOf(buckets), np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for some in _joined_batches(batch.column(0)):
                totals += np.bincount(ngram_buckets(some, longest, known)[0], minlength=buckets)
        used = np.nonzero(totals)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    found = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    rows = found.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[rows["bucket"]] = rows["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between each bucket's smoothed share of the target and of the corpus."""
    buckets = len(corpus)
    in_corpus, in_target = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return np.array([
        math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
        for s, t in zip(corpus.tolist(), target.tolist())
    ], dtype=np.int64)


def _weigh(gains: np.ndarray, longest: int) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = BucketOf(len(gains))
        for batch in batches:
            parts = []
            for some in _joined_batches(pa.array(batch, pa.binary())):
                buckets, owners, words = ngram_buckets(some, longest, known)
                features = np.bincount(owners, minlength=len(some))
                total = np.bincount(owners, gains[buckets], len(some)).astype(np.int64)
                parts.append(pd.DataFrame({
                    "n_features": features, "weight": total // np.maximum(features, 1), "n_words": words,
                }))
            yield pd.concat(parts) if parts else pd.DataFrame({"n_features": [], "weight": [], "n_words": []}, dtype="int64")

    return weigh


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise, drawn by the hash of ``seed`` and id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(float(1 << 32)))))


def resample(
    docs: DataFrame,
    target: DataFrame,
    share_percent: int = SHARE_PERCENT,
    least_words: int = LEAST_WORDS,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Weigh ``docs(doc_id, text)`` by likeness to ``target(text)`` and draw a share of them.

    Returns ``doc_id``, ``n_features`` (n-grams of 1 to ``longest`` words, repeats
    counted), ``weight`` (the mean gain of their buckets in thousandths, rounded
    down), ``score`` (weight plus noise) and ``rank``, one row per document. Of all
    documents with ``least_words`` words or more, the ``share_percent`` per cent
    (rounded down) with the highest scores are drawn and ranked from 1, ties by
    smaller ``doc_id``; all others have a null rank.

    Null and empty texts have no features and weight 0. Repeated rows count each
    for themselves. Rows without an id share one noise value and rank last among
    equal scores. An empty table gives no rows, an empty target weighs by rarity
    alone. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    weigh = F.pandas_udf(_weigh(gains, longest), "n_features long, weight long, n_words long")
    weighed = docs.select("doc_id", weigh(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")
    scored = weighed.select(
        "doc_id", "n_features", "weight", (F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score"),
        (F.col("n_words") >= least_words).alias("eligible"),
    ).checkpoint()

    # Scores are thousandths of small numbers: there are at most some ten thousands of different ones.
    tally = scored.where("eligible").groupBy("score").agg(F.count("*").alias("n")).toPandas()
    tally = tally.sort_values("score", ascending=False)
    drawn = int(tally["n"].sum()) * share_percent // 100
    tally["before"] = tally["n"].cumsum() - tally["n"]
    higher = docs.sparkSession.createDataFrame(
        tally.loc[tally["before"] < drawn, ["score", "before"]].astype("int64").values.tolist(), "score long, before long"
    )
    near = scored.join(F.broadcast(higher), "score", "left").withColumn("near", F.col("eligible") & F.col("before").isNotNull())
    in_score = Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"))
    place = F.col("before") + F.row_number().over(in_score)
    columns = ("doc_id", "n_features", "weight", "score")
    ranked = near.where("near").select(*columns, place.alias("rank"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        near.where("NOT near").select(*columns, F.lit(None).cast("long").alias("rank"))
    )
