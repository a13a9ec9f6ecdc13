"""Turns raw documents into packed training sequences, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, passages
that repeat are cut, sources are mixed to their target weights, and what is left
is packed. Each stage reads what the one before has written, so a lost executor
costs no more than the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.mixing import mixed_documents
from basketlens.llm.packing import pack_documents
from basketlens.llm.queries import MIXTURE, mixture_levels, toxicity_scorer
from basketlens.llm.simhash_dedup import keep_one_per_group
from basketlens.llm.suffix_dedup import remove_repeats
from basketlens.llm.tables import read_text_table
from basketlens.llm.tokens import tokenizer_file
from basketlens.llm.toxicity import without_toxic
from basketlens.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the sentence scorer does not reject."""
    return without_toxic(docs, toxicity_scorer(docs, read_text_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with close fingerprints."""
    return keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that start earlier in the corpus."""
    cut = remove_repeats(docs, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    shorter = cut.withColumn("text", text)
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn(
            "n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
        )
    return shorter.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many tokens as before, in the target weights: scarce sources are read up to four times, others give way.

    Where there is nothing to balance, every document stays once.
    """
    return mixed_documents(docs, mixture_levels(), MIXTURE, epochs=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of all documents that are left."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; every stage's rows are kept in a new shared folder."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_text_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
