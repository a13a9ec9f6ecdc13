"""Reading the text tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.sources.tables import table_path


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``documents``, ``labels``, ``pages``, ``conversations`` or ``embeddings`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
