"""Warehouse builds: raw tables to dimensions, fact, intermediate tables and marts, then checks.

Each table is stored once, as a new version, and read back for everything
downstream, so a build computes every model exactly once and later stages start
from stored Parquet rather than from the whole lineage. Readers of the versions
before are not disturbed. Marts are partitioned by month.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import quality
from basketlens.plans.models import DEFAULT_AS_OF, PanelModels
from basketlens.schemas import RAW_TABLES
from basketlens.sources import versions
from basketlens.sources.tables import read_table

LOOKUP_TABLES = ("store_chains", "category_tree", "holidays", "brand_master", "product_categories")

# Built tables in dependency order; marts are partitioned by month.
BUILD_ORDER = (
    "dim_time", "dim_store", "dim_brand", "dim_category", "dim_user", "fact_transactions",
    "panel_size", "purchase_frequency", "reference_prices",
    "category_performance", "daily_category_store", "panel_summary",
)
PARTITIONED = ("category_performance", "daily_category_store", "panel_summary")

# Dependency layers of BUILD_ORDER; the enriched lines are staged between layers.
BUILD_LAYERS = (
    ("dim_time", "dim_store", "dim_brand", "dim_category", "dim_user"),
    ("fact_transactions",),
    ("enriched_transactions",),
    ("panel_size", "purchase_frequency", "reference_prices", "daily_category_store", "panel_summary"),
    ("category_performance",),
)


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    full_refresh: bool = False,
    max_parallel: int = 4,
    by_receipt: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Build every model into ``warehouse_dir`` and run the data checks; rows per built table.

    Tables are built layer by layer in dependency order; the tables of one
    layer are independent and run as concurrent Spark jobs (``max_parallel``)
    so small tables do not leave the cluster idle.

    Lookup tables are loaded first (copied into the warehouse). Check
    failures are written next to the tables and recorded in the run status;
    they never change the returned counts. Every build computes every table from
    the raw ones, so nothing of an earlier build enters it; a full refresh is marked
    as such in the run status. ``by_receipt`` gives lines and receipts bucketed by
    receipt; staged lines are then read from them rather than stored apart.
    """
    root = warehouse_dir.rstrip("/")
    inputs = versions.inputs_of(spark, data_dir, RAW_TABLES)

    def store(name: str, df: DataFrame) -> DataFrame:
        month = "year_month" if name in PARTITIONED else None
        return versions.publish(df, f"{root}/{name}", inputs, month)

    lookups = {name: store(f"lookups/{name}", read_table(spark, data_dir, name)) for name in LOOKUP_TABLES}
    models = PanelModels(
        spark, data_dir, as_of, overrides=lookups | (by_receipt or {}), lines_by_receipt=by_receipt is not None
    )
    if by_receipt is None:
        # Staged lines feed three dimensions, the fact and two checks: stage them once.
        models.serve("stg_transactions", store("stg_transactions", models.stg_transactions))
    stored: dict[str, DataFrame] = {}
    for layer in BUILD_LAYERS:
        if layer == ("enriched_transactions",):
            # Five tables read the enriched lines: write them once for all of them.
            models.serve("enriched_transactions", store("enriched_transactions", models.enriched_transactions))
            continue
        plans = {name: getattr(models, name) for name in layer}
        with ThreadPoolExecutor(max_workers=max_parallel) as pool:
            done = dict(zip(layer, pool.map(lambda n: store(n, plans[n]), layer), strict=True))
        for name, df in done.items():
            stored[name] = df
            models._overrides[name] = df
            models.__dict__.pop(name, None)
    counts = spark.createDataFrame(
        [(name, stored[name].count()) for name in BUILD_ORDER], "table_name string, row_count bigint"
    )
    report = data_quality_report(models, f"{root}/checks", as_of)
    failed = [r["check_name"] for r in report.where(~F.col("passed")).select("check_name").collect()]
    status = {
        "run_id": uuid.uuid4().hex,
        "as_of": as_of.isoformat(),
        "full_refresh": full_refresh,
        "status": "failed" if failed else "passed",
        "failed_checks": failed,
    }
    spark.createDataFrame([(json.dumps(status),)], "status string").write.mode("overwrite").text(
        f"{root}/_run_status"
    )
    return counts


def data_quality_report(models: PanelModels, checks_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run every check, keep its violating rows under ``checks_dir`` and report failures per check."""
    spark = models.spark
    checks = quality.run_checks(models.check_inputs(), as_of)

    def run(name: str) -> tuple[str, int]:
        path = f"{checks_dir.rstrip('/')}/{name}"
        return name, versions.publish(checks[name], path).count()

    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(run, list(checks)))
    return spark.createDataFrame(rows, "check_name string, failures bigint").withColumn(
        "passed", F.col("failures") == 0
    )
