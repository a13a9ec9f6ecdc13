"""Exact distinct counts that add up over months, kept as bitmaps over dense numbers.

Distinct buyers of two months cannot be added, as some bought in both. A bitmap of the
buyers' numbers can be merged instead: a quarter or a year is counted from the
bitmaps of its months, without another look at the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1_024


def numbered(values: DataFrame, column: str) -> DataFrame:
    """The distinct non-NULL values of ``column`` with a ``number`` each, from 0 without gaps.

    Values are dealt into ``PARTS`` parts that are numbered side by side, so no task orders all of them.
    """
    distinct = values.where(F.col(column).isNotNull()).select(column).distinct()
    dealt = distinct.withColumn("part", F.pmod(F.xxhash64(column), F.lit(PARTS)))
    sizes = dealt.groupBy("part").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    place = F.row_number().over(Window.partitionBy("part").orderBy(column))
    return dealt.join(sizes.select("part", before.alias("before")), "part").select(column, (F.col("before") + place - 1).alias("number"))


def month_bitmaps(lines: DataFrame, numbers: DataFrame, column: str, *keys: str) -> DataFrame:
    """One bitmap per ``year_month``, ``keys`` and bucket of numbers: which values of ``column`` occur there.

    Lines are first reduced to distinct values per cell, where they are read.
    """
    present = lines.where(F.col("year_month").isNotNull()).select("year_month", *keys, column).distinct()
    return present.join(numbers, column).groupBy(
        "year_month", *keys, F.bitmap_bucket_number("number").alias("bucket")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap"))


def _month_number(year_month: Column) -> Column:
    return F.substring(year_month, 1, 4).cast("int") * 12 + F.substring(year_month, 6, 2).cast("int") - 1


def reach(bitmaps: DataFrame, months: int, *keys: str) -> DataFrame:
    """Distinct values in the ``months`` months up to each one that has any, per ``keys``: column ``reached``.

    A bitmap joins every window that its month belongs to; windows end in months that occur in ``bitmaps``.
    """
    last = _month_number(F.col("year_month"))
    spread = bitmaps.withColumn("last", F.explode(F.sequence(last, last + (months - 1))))
    merged = spread.groupBy("last", *keys, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("n"))
    counted = merged.groupBy("last", *keys).agg(F.sum("n").alias("reached"))
    month = F.format_string("%04d-%02d", F.floor(F.col("last") / 12), F.col("last") % 12 + 1)
    return counted.select(month.alias("year_month"), *keys, "reached")


def category_reach(enriched: DataFrame, spans: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
    """Distinct buyers of each parent category in a month, and in the 3 and 12 months up to it.

    Months in which nobody bought the category have no row. Lines without a month or category are left out.
    """
    lines = enriched.where(F.col("parent_category").isNotNull())
    bitmaps = month_bitmaps(lines, numbered(lines, "user_key"), "user_key", "parent_category")
    return reach_over_spans(bitmaps, spans, "parent_category")


def reach_over_spans(bitmaps: DataFrame, spans: tuple[int, ...], *keys: str) -> DataFrame:
    """One column ``buyers_<n>m`` for each number of months in ``spans``, for the months that occur."""
    result = bitmaps.select("year_month", *keys).distinct()
    for months in spans:
        own = reach(bitmaps, months, *keys).withColumnRenamed("reached", f"buyers_{months}m")
        result = result.join(own, ["year_month", *keys])
    return result
