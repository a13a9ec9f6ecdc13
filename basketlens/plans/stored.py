"""Output tables of the session: each run stores a new version, and results are served from the version they made."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketlens.schemas import RAW_TABLES
from basketlens.session import output_path
from basketlens.sources import versions


def store_table(spark: SparkSession, df: DataFrame, *parts: str) -> DataFrame:
    """Store ``df`` as the current version of the table at ``parts`` under the output folder; its stored rows."""
    return versions.publish(df, output_path(spark, *parts))


def folder_of(spark: SparkSession, data_dir: str, area: str, *parts: str) -> str:
    """Where an ``area`` of the output folder keeps what belongs to the data set ``data_dir``."""
    return output_path(spark, area, hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12], *parts)


def store_model(spark: SparkSession, data_dir: str, name: str, df: DataFrame, monthly: bool = False) -> DataFrame:
    """Store a warehouse model of ``data_dir``, partitioned by month if ``monthly``; its stored rows."""
    inputs = versions.inputs_of(spark, data_dir, RAW_TABLES)
    return versions.publish(df, output_path(spark, "warehouse", name), inputs, "year_month" if monthly else None)


def stored_model(
    spark: SparkSession, data_dir: str, name: str, build: Callable[[SparkSession, str], DataFrame]
) -> DataFrame:
    """The model as the last build from these inputs stored it; ``build`` stores it first if none did."""
    inputs = versions.inputs_of(spark, data_dir, RAW_TABLES)
    found = versions.current(spark, output_path(spark, "warehouse", name), inputs)
    return build(spark, data_dir) if found is None else found
