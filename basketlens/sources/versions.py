"""Stored tables that keep every result readable while newer ones are built.

A table is a folder of versions. A write makes a new version and then names it in a
small pointer file; readers take the version that the last pointer names. Versions
are never changed or removed here, so a result read before a rebuild keeps its rows.
Each pointer also names the inputs that the version was built from.

    category_performance/20260701T060000000000-1f3a/year_month=2026-06/part-0.parquet
    category_performance/_versions/20260701T060000000000-1f3a.4be1c02d9a7f.json
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketlens import __version__
from basketlens.sources.sinks import read_partitioned, write_partitioned, write_table
from basketlens.sources.tables import table_path

POINTERS = "_versions"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _listing(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, length and time of each file in a folder (or of the file itself); none if there is no such path."""
    fs, hadoop_path = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(hadoop_path))


def inputs_of(spark: SparkSession, data_dir: str, names: Iterable[str]) -> str:
    """A short name for the present content of raw tables; it changes with their files and with this library's version."""
    state = [(name, _listing(spark, table_path(data_dir, name))) for name in sorted(names)]
    return hashlib.sha256(repr((__version__, data_dir.rstrip("/"), state)).encode()).hexdigest()[:12]


def publish(df: DataFrame, table: str, inputs: str = "any", partition_by: str | None = None) -> DataFrame:
    """Store ``df`` as the current version of ``table`` and return the stored rows."""
    spark = df.sparkSession
    table = table.rstrip("/")
    version = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:4]}"
    if partition_by:
        write_partitioned(df, f"{table}/{version}", partition_by)
    else:
        write_table(df, f"{table}/{version}", mode="errorifexists")
    fs, pointer = _file_system(spark, f"{table}/{POINTERS}/{version}.{inputs}.json")
    # Written under another name first: a pointer that can be seen is complete.
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/{POINTERS}/.{version}")
    out = fs.create(draft)
    out.write(bytearray(df.schema.json().encode()))
    out.close()
    fs.rename(draft, pointer)
    return _read(spark, table, version, df.schema)


def _read(spark: SparkSession, table: str, version: str, schema: T.StructType) -> DataFrame:
    return read_partitioned(spark, f"{table}/{version}", schema)


def versions(spark: SparkSession, table: str, inputs: str | None = None) -> list[tuple[str, str]]:
    """Version and pointer file of every complete version (built from ``inputs``, if given), oldest first."""
    names = [name for name, *_ in _listing(spark, f"{table.rstrip('/')}/{POINTERS}") if name.endswith(".json")]
    found = [(name.split(".")[0], name) for name in names if not name.startswith(".")]
    return [(v, name) for v, name in found if inputs is None or name.split(".")[1] == inputs]


def current(spark: SparkSession, table: str, inputs: str | None = None) -> DataFrame | None:
    """The last stored version of ``table`` (built from ``inputs``, if given), or None."""
    table = table.rstrip("/")
    found = versions(spark, table, inputs)
    if not found:
        return None
    version, pointer = found[-1]
    schema = json.loads("".join(r.value for r in spark.read.text(f"{table}/{POINTERS}/{pointer}").collect()))
    return _read(spark, table, version, T.StructType.fromJson(schema))


def superseded(spark: SparkSession, table: str, days: int = 7) -> list[str]:
    """Folders of versions that were replaced more than ``days`` days ago, for a storage clean-up to delete."""
    limit = f"{dt.datetime.now(dt.UTC) - dt.timedelta(days=days):%Y%m%dT%H%M%S%f}"
    names = [version for version, _ in versions(spark, table)]
    return [f"{table.rstrip('/')}/{old}" for old, newer in zip(names, names[1:]) if newer < limit]
