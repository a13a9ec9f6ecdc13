"""Stored tables keep earlier results readable, reports read them, and decisions carry over from run to run."""

import csv
import pathlib
import shutil
import uuid

import pytest
from pyspark.sql import functions as F
from basketlens.plans import queries
from basketlens.sources import versions
from tests.helpers import data_dir


def test_a_result_survives_the_next_build(spark, tmp_path):
    table = str(tmp_path / "t")
    assert versions.current(spark, table) is None
    first = versions.publish(spark.range(5).withColumn("m", F.lit("a")), table, "x", partition_by="m")
    second = versions.publish(spark.range(9), table, "y")
    assert first.count() == 5 and second.count() == 9
    assert versions.current(spark, table).count() == 9 and versions.current(spark, table, "z") is None
    assert versions.current(spark, table, "x").columns == ["id", "m"]
    assert len(versions.superseded(spark, table, days=-1)) == 1 and not versions.superseded(spark, table)
    (tmp_path / "t" / "_versions" / ".unfinished").write_text("{")
    assert versions.current(spark, table).count() == 9


def test_check_results_survive_the_quality_report(spark):
    repeated = queries.check_unique(spark, data_dir("odd"))
    assert queries.data_quality_report(spark, data_dir("odd")).count() == 6
    assert repeated.count() > 0


def test_changed_inputs_are_not_served_from_an_old_build(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for table in pathlib.Path(data_dir("sf0.001")).iterdir():
        shutil.copyfile(table, tmp_path / "in" / table.name)  # without its mode: given tables may be read-only
    before = versions.inputs_of(spark, str(tmp_path / "in"), ["receipts", "missing"])
    assert versions.inputs_of(spark, str(tmp_path / "in"), ["missing", "receipts"]) == before
    shutil.copyfile(f"{data_dir('odd')}/receipts.parquet", tmp_path / "in" / "receipts.parquet")
    assert versions.inputs_of(spark, str(tmp_path / "in"), ["receipts", "missing"]) != before


def test_questions_can_call_penetration_and_share(spark):
    rows = queries.publish_and_query(
        spark,
        data_dir("odd"),
        """
        SELECT penetration_pct, penetration(unique_buyers, panel_size) AS penetration, discount_pct, category_share_pct,
               share(total_spend, (SELECT sum(item_price) FROM enriched_transactions e
                                   WHERE e.year_month = m.year_month AND e.granular_category = m.granular_category)) AS share
        FROM category_performance m
        """,
        {"unused": 1},
    ).collect()
    assert len(rows) > 10
    assert all(r.penetration_pct == r.penetration and r.category_share_pct == r.share for r in rows)
    odd = spark.sql("SELECT share(1, 0), share(NULL, 2), share(-1, 8), share(1, -32000), share(0, -3)").first()
    assert tuple(odd) == (None, None, -12.5, -0.0, 0.0)
