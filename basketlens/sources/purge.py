"""Erasing what deleted accounts have left in the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.schemas import RAW_TABLES
from basketlens.sources.sinks import read_written, table_exists, write_table

PURGED_TABLES = ("receipts", "receipt_lines", "user_profiles")
REPORT = "table_name string, rows_kept bigint, rows_removed bigint"


def without_deleted_accounts(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Receipts, receipt lines and profiles of accounts that ``app_users`` still holds.

    A line also goes when its receipt does. Lines whose receipt is unknown stay,
    as long as their own account exists.
    """
    users = sources["app_users"]
    accounts = users.select(F.col("id").alias("user_id"))
    receipts = sources["receipts"]
    removed_receipts = receipts.join(accounts, "user_id", "left_anti").select(F.col("id").alias("receipt_id"))
    kept = {
        "receipts": receipts.join(accounts, "user_id", "left_semi"),
        "receipt_lines": sources["receipt_lines"]
        .join(accounts, "user_id", "left_semi")
        .join(removed_receipts, "receipt_id", "left_anti"),
        "user_profiles": sources["user_profiles"].join(
            users.select(F.col("firebase_uid").alias("user_id")), "user_id", "left_semi"
        ),
    }
    return {name: rows.select(*sources[name].columns) for name, rows in kept.items()}


def purge_deleted_accounts(spark: SparkSession, accounts: DataFrame, raw_dir: str, scratch: str) -> DataFrame:
    """Replace the stored tables under ``raw_dir`` by their kept rows; rows kept and removed per table.

    ``accounts`` are the users that still exist. Tables that are not stored are left
    out, and a table that loses no row is not written. Kept rows are gathered under
    ``scratch`` before any table is replaced, so a failed run loses nothing.
    """
    paths = {name: f"{raw_dir.rstrip('/')}/{name}" for name in PURGED_TABLES}
    sources = {name: read_written(spark, path, RAW_TABLES[name]) for name, path in paths.items() if table_exists(spark, path)}
    if len(sources) < len(PURGED_TABLES):
        return spark.createDataFrame([], REPORT)
    counts = []
    for name, rows in without_deleted_accounts(sources | {"app_users": accounts}).items():
        write_table(rows, f"{scratch}/{name}")
        kept = read_written(spark, f"{scratch}/{name}", rows.schema).count()
        counts.append((name, kept, sources[name].count() - kept))
    for name, _, removed in counts:
        if removed:
            write_table(read_written(spark, f"{scratch}/{name}", RAW_TABLES[name]), paths[name])
    return spark.createDataFrame(counts, REPORT)
