"""Near-duplicate product names, grouped transitively by text similarity.

Candidate pairs come from shared pieces of text instead of comparing all names
with the same first word. Two names with ratio >= t differ by at most
``d = (1 - t) * (len a + len b)`` inserted or deleted characters. So when what
follows the first word of the shorter name is cut into more than ``d`` pieces, at
least one piece is also in the longer name, at nearly the same position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.similarity import text_ratio_at_least_udf
from basketlens.functions.text import is_filled
from basketlens.operators.graph import connected_components

DEFAULT_NAME_THRESHOLD = 0.9
# Keeps bounds that are whole numbers from being missed by a rounding error.
SLACK = 1e-9


def _piece_count(length: Column, threshold: float) -> Column:
    """Pieces to cut a name into: one more than its edits to the longest name it can be linked to."""
    return F.floor(length * F.lit(2 * (1 - threshold) / threshold) + F.lit(SLACK)) + 1


def _cut_names(names: DataFrame, threshold: float) -> DataFrame:
    """``(short, first_word, piece, start)``: the rest of each name cut into pieces of nearly equal size.

    A rest with fewer characters than pieces has one empty piece, which every name
    of similar length shares.
    """
    count, size = _piece_count(F.col("length"), threshold), F.length("rest")

    def cut(i: Column) -> Column:
        start = F.floor(i * size / count)
        return F.struct(
            F.substr("rest", (start + 1).cast("int"), (F.floor((i + 1) * size / count) - start).cast("int")).alias("piece"),
            start.alias("start"),
        )

    whole = F.array(F.struct(F.lit("").alias("piece"), F.lit(0).cast("bigint").alias("start")))
    pieces = F.when(size < count, whole).otherwise(F.transform(F.sequence(F.lit(0).cast("bigint"), count - 1), cut))
    return names.select(F.col("lname").alias("short"), "length", "first_word", F.inline(pieces))


def _all_pieces(names: DataFrame, threshold: float) -> DataFrame:
    """``(long, first_word, piece, at)``: every part of each name that can be a piece of a shorter one."""
    size = F.length("rest")
    word = F.length("first_word")

    def sizes(length: Column) -> Column:
        count = _piece_count(length, threshold)
        left = length - word
        cut = F.array(F.floor(left / count), F.ceil(left / count))
        return F.when(left < count, F.array(F.lit(0).cast("bigint"))).otherwise(cut)

    shortest = F.greatest(F.ceil(F.col("length") * F.lit(threshold / (2 - threshold)) - F.lit(SLACK)), word)
    lengths = F.sequence(shortest.cast("bigint"), F.col("length").cast("bigint"))
    sized = names.withColumn("size", F.explode(F.array_distinct(F.flatten(F.transform(lengths, sizes)))))
    last = F.when(F.col("size") == 0, F.lit(0)).otherwise(size - F.col("size"))
    placed = sized.where(F.col("size") <= size).withColumn("at", F.explode(F.sequence(F.lit(0).cast("bigint"), last.cast("bigint"))))
    return placed.select(
        F.col("lname").alias("long"),
        F.col("length").alias("long_length"),
        "first_word",
        F.substr("rest", (F.col("at") + 1).cast("int"), F.col("size").cast("int")).alias("piece"),
        "at",
    )


def candidate_pairs(lnames: DataFrame, threshold: float = DEFAULT_NAME_THRESHOLD) -> DataFrame:
    """Pairs ``a < b`` of lower-cased names that may be linked; no pair that is linked is missing."""
    names = (
        lnames.select("lname")
        .withColumn("first_word", F.split("lname", " ", 2)[0])
        .withColumn("length", F.length("lname"))
        .withColumn("rest", F.substr("lname", F.length("first_word") + 1))
    )
    longer_by = F.col("long_length") - F.col("length")
    edits = F.lit(1 - threshold) * (F.col("long_length") + F.col("length")) + F.lit(SLACK)
    # Insertions and deletions before a piece move it; the difference in length limits both.
    near = (F.col("piece") == "") | (F.abs(2 * (F.col("at") - F.col("start")) - longer_by) <= edits)
    return (
        _cut_names(names, threshold)
        .join(_all_pieces(names, threshold), ["first_word", "piece"])
        .where((longer_by >= 0) & (longer_by <= edits) & (F.col("short") != F.col("long")) & near)
        .select(F.least("short", "long").alias("a"), F.greatest("short", "long").alias("b"))
        .distinct()
    )


def product_name_dedup_groups(staged_lines: DataFrame, threshold: float = DEFAULT_NAME_THRESHOLD) -> DataFrame:
    """Per product name: the smallest name of its near-duplicate group and the group's size."""
    names = (
        staged_lines.where(is_filled("normalized_name"))
        .select("normalized_name")
        .distinct()
        .withColumn("lname", F.lower("normalized_name"))
    )
    lnames = names.select("lname").distinct()
    links = (
        candidate_pairs(lnames, threshold)
        .withColumn("score", text_ratio_at_least_udf(F.col("a"), F.col("b"), F.lit(float(threshold))))
        .where(F.col("score").isNotNull())
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )
    components = connected_components(lnames.select(F.col("lname").alias("id")), links)
    grouped = names.join(components.withColumnRenamed("id", "lname"), "lname")
    per_group = grouped.groupBy("component").agg(
        F.min("normalized_name").alias("group_key"), F.count(F.lit(1)).alias("group_size")
    )
    return grouped.join(per_group, "component").select("normalized_name", "group_key", "group_size")
