"""Round trips of written files and tables, and order-independent incremental merges."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from basketlens.schemas import RECEIPT_LINES
from basketlens.sources.extract import load_table
from basketlens.sources.sinks import read_csv, write_csv
from tests.helpers import data_dir


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_csv_round_trip_keeps_null_empty_and_quotes(spark):
    # Made-up values with a quote, a comma and both kinds of missing text.
    rows = [("a", 'say "hi", ok', 1.25), ("b", "", None), ("c", None, 0.1)]
    df = spark.createDataFrame(rows, "k string, v string, x double")
    path = os.path.join(_scratch(), "out")
    write_csv(df.orderBy("k"), path)
    back = sorted(tuple(r) for r in read_csv(spark, path, df.schema).collect())
    assert back == sorted(rows)


def test_load_table_empty_batch_leaves_target_untouched(spark):
    target = os.path.join(_scratch(), "raw_lines")
    empty = spark.createDataFrame([], "ID string, Value int")
    assert load_table(empty, target) == 0
    assert not os.path.exists(target)
    batch = spark.createDataFrame([("x", 1), ("x", 1)], "ID string, Value int")
    assert load_table(batch, target) == 2
    assert load_table(batch, target) == 2
    stored = spark.read.parquet(target)
    assert stored.columns == ["id", "value"] and stored.count() == 4
    assert load_table(empty, target, overwrite=True) == 0
    assert spark.read.parquet(target).count() == 4
    assert load_table(batch, target, overwrite=True) == 2
    assert spark.read.parquet(target).count() == 2


def test_seed_csv_reads_with_declared_schema(spark):
    from basketlens.schemas import STORE_CHAINS
    from basketlens.sources.tables import read_seed

    path = os.path.join(_scratch(), "stores.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up chains, one with a comma and accented text.
        f.write('store_name,retailer_group,store_type,is_discounter\n')
        f.write('"Chaîne, Nord",Groupe A,Supermarket,true\n')
        f.write('Kleine Winkel,Groupe B,Convenience,false\n')
    rows = sorted(tuple(r) for r in read_seed(spark, path, STORE_CHAINS).collect())
    assert rows == [("Chaîne, Nord", "Groupe A", "Supermarket", True), ("Kleine Winkel", "Groupe B", "Convenience", False)]


def _thirds(spark):
    lines = spark.read.schema(RECEIPT_LINES).parquet(os.path.join(data_dir("odd"), "receipt_lines.parquet"))
    # Split by receipt and price, so that versions of one line arrive in different batches.
    part = F.pmod(F.xxhash64("receipt_id", "item_price"), F.lit(3))
    return lines, [lines.where(part == i) for i in range(3)]


def _files(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(root) for f in fs}


def test_snapshot_keeps_completed_receipts_and_skips_empty_sources(spark):
    from basketlens.sources.extract import OPERATIONAL_TABLES, snapshot_tables
    from basketlens.sources.tables import read_table

    folder = data_dir("odd")
    sources = {name: read_table(spark, folder, name) for name in OPERATIONAL_TABLES}
    raw = os.path.join(_scratch(), "raw")
    first = {r.table_name: r.rows_loaded for r in snapshot_tables(spark, sources, raw).collect()}
    completed = sources["receipts"].where(F.col("status") == "COMPLETED").count()
    assert first["receipts"] == completed
    assert first["receipt_lines"] == sources["receipt_lines"].count()
    emptied = dict(sources, app_users=sources["app_users"].limit(0))
    second = {r.table_name: r.rows_loaded for r in snapshot_tables(spark, emptied, raw).collect()}
    assert second["app_users"] == 0
    assert spark.read.parquet(os.path.join(raw, "app_users")).count() == first["app_users"]
    assert second["receipt_lines"] == first["receipt_lines"]
    assert spark.read.parquet(os.path.join(raw, "receipt_lines")).count() == first["receipt_lines"]
