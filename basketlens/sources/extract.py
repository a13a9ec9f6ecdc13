"""Loading operational snapshots and batches into raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlens.sources.sinks import table_exists, write_table

# The operational tables snapshotted every day, in load order.
OPERATIONAL_TABLES = ("receipt_lines", "receipts", "app_users", "user_profiles")


def completed_only(receipts: DataFrame) -> DataFrame:
    """Receipts whose status is exactly 'COMPLETED' (case-sensitive, untrimmed)."""
    return receipts.where(F.col("status") == F.lit("COMPLETED"))


def lower_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def load_table(df: DataFrame, path: str, overwrite: bool = False) -> int:
    """Append ``df`` to (or replace) the raw table at ``path``; return the rows written.

    Column names are stored lower-case. An empty batch writes nothing, so the
    target (or its absence) is left untouched even when replacing. The row
    count is observed during the write itself, with no second pass.
    """
    df = lower_case_columns(df)
    if df.isEmpty():
        return 0
    spark = df.sparkSession
    mode = "overwrite" if overwrite or not table_exists(spark, path) else "append"
    observation = Observation("rows_loaded")
    write_table(df.observe(observation, F.count(F.lit(1)).alias("rows")), path, mode)
    return int(observation.get["rows"])


def snapshot_tables(
    spark: SparkSession, sources: dict[str, DataFrame], raw_dir: str
) -> DataFrame:
    """Replace each raw table with its source snapshot; one row of rows loaded per table.

    Receipts are limited to completed ones. A source with no rows reports 0
    and leaves its raw table as it was.
    """
    counts = []
    for name in OPERATIONAL_TABLES:
        df = sources[name]
        if name == "receipts":
            df = completed_only(df)
        counts.append((name, load_table(df, f"{raw_dir.rstrip('/')}/{name}", overwrite=True)))
    return spark.createDataFrame(counts, "table_name string, rows_loaded bigint")
