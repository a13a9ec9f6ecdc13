"""Writing tables and files, and reading them back.

Tables are Parquet folders replaced whole (or appended); marts are written
partitioned by month so report and export filters prune partitions. CSV
files are written by the executors as a folder of ordered parts with a
header, quotes escaped by doubling and an explicit NULL marker so that NULL
and '' stay distinct when read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

CSV_NULL = "\\N"
CSV_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Replace (or append to) the Parquet table at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV parts under ``path``; a sorted ``df`` gives parts in order."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_csv_per_value(df: DataFrame, path: str, column: str, order: list[Column]) -> None:
    """Write one headed CSV file for each value of ``column``, in a folder named by the value, its rows in ``order``."""
    rows = df.repartition(column).sortWithinPartitions(column, *order)
    rows.write.mode("overwrite").options(**CSV_OPTIONS).partitionBy(column).csv(path)


def folder_name(spark: SparkSession, column: str, value: str | None) -> str:
    """The folder of a partition, with special characters escaped as Spark does."""
    return spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString(column, value)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true").csv(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been written at ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def write_partitioned(df: DataFrame, path: str, partition_col: str = "year_month", dynamic: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_col``.

    Static mode replaces the whole table, so months that vanished from the
    input vanish from the table; dynamic mode replaces only the months present.
    Rows are first grouped by the partition value, so that a month makes few
    files; adaptive execution splits months that are too large for one task.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table back with its original schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
