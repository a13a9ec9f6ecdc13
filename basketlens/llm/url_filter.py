"""Allow and block rules for urls, kept in a Bloom filter cascade.

A rule is a host and the beginning of a path, such as ``example.org/news``; it
covers the host's subdomains too. For every url the keys that could be rules are
listed, and the longest one that is a rule decides.

Whether a key is a rule is answered by a cascade of Bloom filters. The first
holds the rules; the second holds the other keys of the corpus that the first
takes for rules by mistake; the third the rules that the second takes for
mistakes; and so on until no mistake is left. Because every key of the corpus
took part in building it, the answers for the corpus are exact. The cascade
takes a few bytes per rule, and urls are judged where they are read, without a
join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules that one cascade may hold; keeps its size below about 30 MB.
MOST_RULES = 5_000_000
#: Bits per key of the levels after the first, and hash functions of every level.
LATER_BITS = 2.5
HASHES = 2


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Independent 64-bit hashes of 64-bit keys."""
    z = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
    return z ^ (z >> np.uint64(31))


@dataclass
class BloomFilter:
    """A set of 64-bit keys with false positives."""

    bits: np.ndarray
    level: int

    @classmethod
    def of(cls, keys: np.ndarray, bits_per_key: float, level: int) -> BloomFilter:
        made = cls(np.zeros(max(64, math.ceil(len(keys) * bits_per_key)), dtype=bool), level)
        for places in made._places(keys):
            made.bits[places] = True
        return made

    def _places(self, keys: np.ndarray) -> list[np.ndarray]:
        size = np.uint64(len(self.bits))
        return [(_mix(keys, self.level * HASHES + i + 1) % size).astype(np.int64) for i in range(HASHES)]

    def __contains__(self, key: int) -> bool:
        return bool(self.test(np.array([key]))[0])

    def test(self, keys: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([self.bits[p] for p in self._places(keys)])


@dataclass
class Cascade:
    """Alternating filters; a key is listed if the first level that rejects it has an odd index."""

    levels: list[BloomFilter] = field(default_factory=list)

    def test(self, keys: np.ndarray) -> np.ndarray:
        """Exact membership for every key that took part in building the cascade."""
        listed = np.zeros(len(keys), dtype=bool)
        left = np.arange(len(keys))
        for n, level in enumerate(self.levels):
            left = left[level.test(keys[left])]
            listed[left] = n % 2 == 0
        return listed

    def complete(self, inside: np.ndarray, outside: np.ndarray) -> None:
        """Add levels until ``outside``, the other keys that the levels so far take in, is told from ``inside``."""
        while len(outside):
            level = BloomFilter.of(outside, LATER_BITS * HASHES, len(self.levels))
            self.levels.append(level)
            inside, outside = outside, inside[level.test(inside)]


def build_cascade(universe: DataFrame, rules: Iterable[str]) -> Cascade:
    """A cascade that tells ``rules`` from all other keys of ``universe(key_hash)``.

    The corpus is read once, to find what the first level takes for a rule; that
    level is sized so that about as many keys pass by mistake as there are rules.
    """
    spark = universe.sparkSession
    texts = sorted(set(rules))
    if len(texts) > MOST_RULES:
        raise ValueError(f"a cascade holds up to {MOST_RULES} rules; split the list")
    if not texts:
        return Cascade()
    listed = spark.createDataFrame([(t,) for t in texts], "rule string").select(F.xxhash64("rule")).toPandas()
    inside = np.unique(listed.iloc[:, 0].to_numpy(dtype=np.int64))
    keys = universe.select("key_hash").distinct()
    rate = min(0.5, len(inside) / max(1, keys.count()))
    first = BloomFilter.of(inside, HASHES / -math.log(1 - rate ** (1 / HASHES)), 0)
    shared = spark.sparkContext.broadcast((first, inside))

    def mistaken(batches):
        level, known = shared.value
        for batch in batches:
            values = batch.column(0).to_numpy()
            values = values[level.test(values)]
            yield pa.RecordBatch.from_arrays([pa.array(values[~np.isin(values, known)])], names=["key_hash"])

    outside = keys.mapInArrow(mistaken, "key_hash long").toPandas()["key_hash"].to_numpy(dtype=np.int64)
    cascade = Cascade([first])
    cascade.complete(inside, outside)
    return cascade


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; '' without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, path_lengths: Iterable[int], most_labels: int) -> Column:
    """All keys of up to ``most_labels`` labels that would cover a url: its parent domains with each beginning of the path."""
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(labels) - most_labels + 1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    lengths = F.array(*(F.lit(n) for n in sorted(set(path_lengths))))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n))
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))


def in_cascade(hashes: Column, cascade: Cascade, spark) -> Column:
    """For an array of key hashes, which of them are listed."""
    shared = spark.sparkContext.broadcast(cascade)

    @F.arrow_udf("array<boolean>")
    def listed(keys: pa.Array) -> pa.Array:
        sizes = np.diff(keys.offsets.to_numpy())
        found = shared.value.test(keys.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(found))

    return listed(hashes)


def judge_urls(pages: DataFrame, allow: Iterable[str], block: Iterable[str], blocked_hosts: Iterable[str] = ()) -> DataFrame:
    """``pages(page_id, url)`` to ``(page_id, host, path, rule, verdict)``, one row per page.

    ``allow`` and ``block`` are rules ``host/path``; the longest that covers a url
    decides. A url that none covers is blocked if its host or a parent domain is
    in ``blocked_hosts``, and allowed otherwise; its ``rule`` is null. Null urls
    and urls without ``://`` have an empty host and path and are allowed. Repeated
    rows and null ids keep their rows; other columns are ignored.
    """
    spark = pages.sparkSession
    allow, block = set(allow), set(block)
    hosts = {f"//{h}/" for h in blocked_hosts}
    if allow & block:
        raise ValueError(f"both allowed and blocked: {sorted(allow & block)}")
    lengths = {len(r) - r.index("/") for r in allow | block}
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = max((r.partition("/")[0].count(".") + 1 for r in {*allow, *block, *(h.strip("/") for h in hosts)}), default=1)
    domains = F.transform(rule_keys(F.col("host"), F.lit("/"), [1], labels), lambda k: F.concat(F.lit("//"), k))
    keyed = parts.withColumn("keys", F.concat(rule_keys(F.col("host"), F.col("path"), lengths, labels), domains))
    universe = keyed.select("host", "path", "keys").distinct().select(F.explode("keys").alias("key"))
    universe = universe.select(F.xxhash64("key").alias("key_hash"))

    hashes = F.transform("keys", lambda k: F.xxhash64(k))
    tested = keyed.select(
        "page_id", "host", "path", "keys",
        in_cascade(hashes, build_cascade(universe, allow), spark).alias("allowed"),
        in_cascade(hashes, build_cascade(universe, block | hosts), spark).alias("blocked"),
    )
    hits = F.filter(F.arrays_zip("keys", "allowed", "blocked"), lambda h: h["allowed"] | h["blocked"])
    ranked = F.transform(hits, lambda h: F.struct(
        (~h["keys"].startswith("//")).alias("is_rule"), F.length(h["keys"]).alias("length"),
        h["keys"].alias("key"), h["allowed"].alias("allowed"),
    ))
    best = tested.select("page_id", "host", "path", F.array_max(ranked).alias("best"))
    return best.select(
        "page_id", "host", "path",
        F.when(F.col("best.is_rule"), F.col("best.key")).alias("rule"),
        F.when(F.col("best").isNull() | F.col("best.allowed"), "allow").otherwise("block").alias("verdict"),
    )
