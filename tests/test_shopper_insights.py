"""Shopper-insight, category-matcher and purge jobs match their reference SQL and keep their promises."""

import shutil

import pytest
from pyspark.sql import functions as F
from basketlens.operators import shopper_insights_sql as sql
from basketlens.plans import insights, queries
from basketlens.plans.models import PanelModels
from basketlens.plans.stored import folder_of
from basketlens.sources.purge import without_deleted_accounts
from tests.helpers import data_dir, rows_of


def test_new_reference_prices_come_from_stored_counts(spark):
    insights.reference_price_history(spark, data_dir("odd"))
    history = insights.reference_price_history(spark, data_dir("odd"))
    assert history.inputFiles() and all("daily_price_counts" in f for f in history.inputFiles())


def test_purge_leaves_no_row_of_a_deleted_account(spark):
    models = PanelModels(spark, data_dir("sf0.01"))
    # One account in five is taken out, as if deleted.
    left = models.app_users.where(F.pmod(F.xxhash64("id"), F.lit(5)) != 0)
    sources = {n: models.table(n) for n in ("receipts", "receipt_lines", "user_profiles")} | {"app_users": left}
    kept = without_deleted_accounts(sources)
    assert 0 < kept["receipts"].count() < sources["receipts"].count()
    accounts = left.select(F.col("id").alias("user_id"))
    assert kept["receipt_lines"].join(accounts, "user_id", "left_anti").isEmpty()
    assert rows_of(without_deleted_accounts(kept | {"app_users": left})["receipts"].toPandas()) == rows_of(
        kept["receipts"].toPandas()
    )


def test_purge_is_final(spark, tmp_path):
    source = data_dir("odd")
    for name in ("receipt_lines", "receipts", "user_profiles"):
        shutil.copy(f"{source}/{name}.parquet", tmp_path)
    users = spark.read.parquet(f"{source}/app_users.parquet")
    # One account in five is taken out, as if deleted.
    users.where(F.pmod(F.xxhash64("id"), F.lit(5)) != 0).write.parquet(f"{tmp_path}/app_users.parquet")
    queries.daily_extract_load(spark, str(tmp_path))
    first = {r.table_name: r for r in queries.deleted_account_purge(spark, str(tmp_path)).collect()}
    again = {r.table_name: r for r in queries.deleted_account_purge(spark, str(tmp_path)).collect()}
    assert all(r.rows_removed > 0 for r in first.values())
    assert {n: (r.rows_kept, r.rows_removed) for n, r in again.items()} == {n: (r.rows_kept, 0) for n, r in first.items()}
    left = spark.read.parquet(f"{tmp_path}/app_users.parquet").select(F.col("id").alias("user_id"))
    for area in ("raw", "landed"):
        for name in ("receipts", "receipt_lines"):
            stored = spark.read.parquet(folder_of(spark, str(tmp_path), area, name))
            assert not stored.isEmpty() and stored.join(left, "user_id", "left_anti").isEmpty()
