"""Reading the raw tables of a data set folder with their declared schemas.

A data set folder holds one Parquet file (or folder) per table, named after
the table. Reading with a declared schema keeps column types fixed and lets
Parquet prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of ``data_dir``, with its declared schema."""
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_seed(spark: SparkSession, path: str, schema) -> DataFrame:
    """A hand-kept lookup kept as a headed UTF-8 CSV file, read with its declared schema.

    Lookups are small curated lists, which is why they may be broadcast later.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_operational_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 16,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Snapshot one table of the operational database over JDBC, in parallel slices.

    With ``partition_column`` and ``bounds`` the read is split into
    ``num_partitions`` range queries run by the executors; the declared
    ``schema`` selects and types the columns, so only those are fetched.
    Filters applied to the result are pushed into the database's SQL.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column and bounds:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
