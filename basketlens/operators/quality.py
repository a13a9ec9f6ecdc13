"""Data-quality checks: each returns the violating rows, and no rows means a pass."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2026, 7, 1)

# Declared unique columns, as (model, column).
UNIQUE_DECLARATIONS = (
    ("receipt_lines", "id"),
    ("receipts", "id"),
    ("app_users", "id"),
    ("app_users", "firebase_uid"),
    ("user_profiles", "id"),
    ("stg_transactions", "transaction_id"),
    ("stg_receipts", "receipt_id"),
    ("stg_users", "user_id"),
    ("stg_brands_off", "brand_name"),
    ("stg_stores_osm", "osm_id"),
    ("dim_time", "date_key"),
    ("dim_store", "store_name"),
    ("dim_brand", "brand_name"),
    ("dim_category", "granular_category"),
    ("dim_user", "user_key"),
    ("dim_user", "user_id"),
    ("fact_transactions", "transaction_id"),
    ("panel_summary", "year_month"),
)

# Declared not-null columns, per model.
NOT_NULL_DECLARATIONS = (
    ("receipt_lines", ("id", "user_id", "receipt_id")),
    ("receipts", ("id", "user_id")),
    ("app_users", ("id", "firebase_uid")),
    ("user_profiles", ("id", "user_id")),
    ("stg_transactions", ("transaction_id", "user_id", "store_name", "granular_category", "item_price")),
    ("stg_receipts", ("receipt_id", "user_id", "store_name")),
    ("stg_users", ("user_id",)),
    ("stg_brands_off", ("brand_name",)),
    ("stg_stores_osm", ("osm_id",)),
    ("dim_time", ("date_key",)),
    ("dim_store", ("store_name", "retailer_group")),
    ("dim_brand", ("brand_name",)),
    ("dim_category", ("granular_category", "parent_category", "group_name")),
    ("dim_user", ("user_key", "user_id")),
    ("fact_transactions", ("transaction_id", "date_key", "store_name", "granular_category", "user_key")),
    ("category_performance", ("year_month", "granular_category", "store_name")),
    ("daily_category_store", ("date_key", "parent_category", "store_name")),
    ("panel_summary", ("year_month",)),
)


def duplicated_values(df: DataFrame, model: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur on more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def check_unique(models, declarations=UNIQUE_DECLARATIONS) -> DataFrame:
    """Every declared unique column's repeated values. ``models`` maps a name to its DataFrame."""
    parts = [duplicated_values(models[m], m, c) for m, c in declarations]
    return reduce(DataFrame.unionByName, parts)


def null_counts(df: DataFrame, model: str, columns: tuple[str, ...]) -> DataFrame:
    """NULL rows per column in one pass over ``df``, one row per column with any."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
        ).alias("s")
    ).select("s.*")
    return stacked.where(F.col("null_rows") > 0).select(
        F.lit(model).alias("model"), "column_name", "null_rows"
    )


def check_not_null(models, declarations=NOT_NULL_DECLARATIONS) -> DataFrame:
    """Declared not-null columns that hold NULLs, with their NULL row counts ('' is not NULL)."""
    parts = [null_counts(models[m], m, cols) for m, cols in declarations]
    return reduce(DataFrame.unionByName, parts)


def check_relationship(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact dates missing from the calendar, with their line counts."""
    return (
        fact.where(F.col("date_key").isNotNull())
        .join(F.broadcast(calendar.select("date_key")), "date_key", "left_anti")
        .groupBy("date_key")
        .agg(F.count(F.lit(1)).alias("orphan_lines"))
    )


def check_orphan_categories(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Fact granular categories missing from the category dimension, with line counts."""
    return (
        fact.join(F.broadcast(categories.select("granular_category")), "granular_category", "left_anti")
        .groupBy("granular_category")
        .agg(F.count(F.lit(1)).alias("orphan_transactions"))
    )


def check_future_dates(fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Fact lines dated after the run date."""
    return fact.where(F.col("date_key") > F.lit(as_of)).select("transaction_id", "date_key", "store_name")


def check_penetration_bounds(mart: DataFrame) -> DataFrame:
    """Mart cells whose penetration lies outside 0-100 percent (NULL passes)."""
    return mart.where((F.col("penetration_pct") < 0) | (F.col("penetration_pct") > 100)).select(
        "year_month", "granular_category", "store_name", "brand_name", "penetration_pct"
    )


def run_checks(models, as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Every check's violating rows, by check name."""
    return {
        "check_unique": check_unique(models),
        "check_not_null": check_not_null(models),
        "check_relationship": check_relationship(models["fact_transactions"], models["dim_time"]),
        "check_orphan_categories": check_orphan_categories(
            models["fact_transactions"], models["dim_category"]
        ),
        "check_future_dates": check_future_dates(models["fact_transactions"], as_of),
        "check_penetration_bounds": check_penetration_bounds(models["category_performance"]),
    }


def validate_lines(receipt_lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every raw line with the first rule it fails (NULL when valid).

    Identical rows are grouped first (map-side combined, so a hot copy set
    never lands in one task) and expanded back: of k copies one keeps its
    verdict and k-1 become duplicates.
    """
    known = receipts.select(F.col("id").alias("receipt_id")).distinct().withColumn("receipt_known", F.lit(True))
    copies = receipt_lines.groupBy(*receipt_lines.columns).agg(F.count(F.lit(1)).alias("copies"))
    checked = copies.join(known, "receipt_id", "left")
    first_reason = (
        F.when(F.col("id").isNull() | F.col("user_id").isNull() | F.col("receipt_id").isNull(), "missing_key")
        .when(F.col("receipt_known").isNull(), "unknown_receipt")
        .when(F.col("item_price").isNull(), "missing_price")
        .when(F.col("date").isNull(), "missing_date")
    )
    expanded = checked.select(
        *receipt_lines.columns,
        first_reason.alias("first_reason"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy_no"),
    )
    reason = F.coalesce(F.col("first_reason"), F.when(F.col("copy_no") > 1, F.lit("duplicate")))
    return expanded.select(*receipt_lines.columns, reason.alias("reason")).withColumn(
        "is_valid", F.col("reason").isNull()
    )


def line_validation_quarantine(receipt_lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per raw line: id, receipt_id, is_valid and the failing rule."""
    return validate_lines(receipt_lines, receipts).select("id", "receipt_id", "is_valid", "reason")
