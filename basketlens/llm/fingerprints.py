"""SimHash document fingerprints and search within a Hamming radius, all in DataFrame operations.

Every word of a text votes on 64 bits: its hash says for or against each bit, its
weight says how much (long words carry more meaning than short ones). The majority
sets the bit, so similar texts get fingerprints that differ in few bits.

The search keeps permuted block tables: the fingerprint is cut into six blocks, and
fingerprints that differ in at most three bits agree on at least three blocks. Each
choice of three blocks is one table; fingerprints that agree on them are joined and
their distance is verified in the join.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: First bit and number of bits of each block of the search tables.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
RADIUS = 3
#: Characters of a word that count for its weight, which is the square of their number.
WEIGHED_CHARS = 16
#: Bits i and i + 32 are counted in the two halves of one long sum.
TWO_LANES = (1 << 32) + 1
LOW_LANE = (1 << 32) - 1


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def add_fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per distinct ``keys`` with the ``fingerprint`` (long) of its text.

    A text that is null or has no words gets fingerprint 0. Votes are summed
    where the text lies before anything is shuffled. A text may hold up to 16
    million long words.
    """
    words = texts.select(*keys, F.explode(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")).alias("_word"))
    length = F.least(F.length("_word"), F.lit(WEIGHED_CHARS))
    votes = words.select(*keys, F.xxhash64("_word").alias("_hash"), (length * length).cast("long").alias("_weight"))
    sums = [
        F.sum(F.shiftright("_hash", i).bitwiseAND(F.lit(TWO_LANES)) * F.col("_weight")).alias(f"_votes{i}")
        for i in range(32)
    ]
    counted = votes.groupBy(*keys).agg(F.sum("_weight").alias("_total"), *sums)

    def bit(i: int) -> Column:
        both = F.col(f"_votes{i % 32}")
        lane = both.bitwiseAND(F.lit(LOW_LANE)) if i < 32 else F.shiftrightunsigned(both, 32)
        return F.when(lane * 2 > F.col("_total"), F.lit(_signed(1 << i))).otherwise(F.lit(0).cast("long"))

    bits = reduce(lambda a, b: a.bitwiseOR(b), map(bit, range(64)))
    return counted.select(*keys, bits.alias("fingerprint"))


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(64.0)


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs ``(query, fingerprint)`` of distinct fingerprints that differ in at most ``radius`` bits.

    Both inputs have a column ``fingerprint``; equal ones are paired too.
    """
    if not 0 <= radius <= RADIUS:
        raise ValueError(f"the block tables find distances up to {RADIUS}")
    masks = [
        _signed(reduce(or_, (((1 << n) - 1) << at for at, n in chosen)))
        for chosen in combinations(BLOCKS, len(BLOCKS) - RADIUS)
    ]

    def tables(df: DataFrame, name: str) -> DataFrame:
        entries = F.array(*(
            F.struct(F.lit(t).alias("table"), F.col(name).bitwiseAND(F.lit(m)).alias("blocks"))
            for t, m in enumerate(masks)
        ))
        distinct = df.select(F.col("fingerprint").alias(name)).distinct()
        return distinct.select(name, F.inline(entries))

    # Each fingerprint has many table entries, which Spark's size estimates miss: without the hint it may broadcast them.
    pairs = tables(queries, "query").join(tables(prints, "found").hint("merge"), ["table", "blocks"])
    near = pairs.where(F.bit_count(F.col("query").bitwiseXOR(F.col("found"))) <= radius)
    return near.select("query", F.col("found").alias("fingerprint")).distinct()
