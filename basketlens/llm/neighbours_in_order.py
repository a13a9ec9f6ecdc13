"""Pairing every document with the next one in descending order of ``doc_id``, without one global sort."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DOCS_PER_RANGE = 2_048
MOST_RANGES = 50_000


def with_next_text(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` to ``(doc_id, text, next_text)``; the last document is followed by the first.

    The ids are cut into ranges of about equally many documents (at most
    ``MOST_RANGES``), each ordered by a task of its own; the first document of a part is copied to the end of
    the part before it. Null texts count as empty. Rows that share an id follow
    one another by the hash of their texts. Rows without an id have no place in
    the order: their ``next_text`` is null.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    n = texts.where(F.col("doc_id").isNotNull()).count()
    unplaced = texts.where(F.col("doc_id").isNull()).withColumn("next_text", F.lit(None).cast("string"))
    if not n:
        return unplaced
    ranges = min(MOST_RANGES, n // DOCS_PER_RANGE + 1)
    texts = texts.withColumn("id", F.col("doc_id").cast("double"))
    shares = [i / ranges for i in range(1, ranges)]
    borders = sorted(set(texts.approxQuantile("id", shares, 0.2 / ranges))) if shares else []
    # A double holds only 53 bits of an id, but keeps their order, which is all that ranges need.
    ranged = Bucketizer(splits=[-float("inf"), *(borders or [0.0]), float("inf")], inputCol="id", outputCol="part", handleInvalid="keep")
    texts = ranged.transform(texts).drop("id")
    placed = texts.where(F.col("doc_id").isNotNull()).withColumn("copied", F.lit(False))

    parts = placed.groupBy("part").agg(F.max("doc_id").alias("doc_id"))
    downward = Window.orderBy(F.desc("part"))
    before = F.coalesce(F.lag("part").over(downward), F.min("part").over(Window.partitionBy()))
    heads = parts.select("doc_id", before.alias("part"))
    copies = texts.drop("part").join(F.broadcast(heads), "doc_id").select("doc_id", "text", "part", F.lit(True).alias("copied"))

    order = Window.partitionBy("part").orderBy("copied", F.desc("doc_id"), F.xxhash64("text"))
    paired = placed.unionByName(copies).withColumn("next_text", F.lead("text").over(order))
    return paired.where(~F.col("copied")).select("doc_id", "text", "next_text").unionByName(unplaced)
