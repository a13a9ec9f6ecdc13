"""Dimensions of the star schema: calendar, store chain, brand, category and panelist.

Natural keys throughout, except the panelist's pseudonymous ``user_key``.
Dimensions are rebuilt whole on every run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.text import is_filled
from basketlens.operators.staging import EXCLUDED_GRANULAR_CATEGORIES, EXCLUDED_PARENT_CATEGORIES

CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)
DEFAULT_AS_OF = dt.date(2026, 7, 1)
ACTIVE_DAYS = 60


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One ``date_day`` per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_day")
    )


def dim_time(
    spark: SparkSession,
    holidays: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Calendar with ISO weeks (Monday = 1), month and quarter bounds, weekend and holiday flags."""
    d = F.col("date_key")
    day_of_week = F.weekday(d) + 1
    days = date_spine(spark, start, end).select(F.col("date_day").alias("date_key"))
    calendar = days.select(
        d,
        day_of_week.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.weekofyear(d).alias("iso_week_of_year"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter_number"),
        F.year(d).alias("year"),
        F.date_sub(d, F.weekday(d)).alias("week_start"),
        F.trunc(d, "month").alias("month_start"),
        F.last_day(d).alias("month_end"),
        F.trunc(d, "quarter").alias("quarter_start"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        (day_of_week >= 6).alias("is_weekend"),
    )
    hol = holidays.select(
        F.col("holiday_date").alias("date_key"), "holiday_name", "holiday_name_nl", "holiday_name_fr"
    ).dropDuplicates(["date_key"]).withColumn("is_holiday", F.lit(True))
    return calendar.join(F.broadcast(hol), "date_key", "left").select(
        *calendar.columns,
        F.col("is_holiday").isNotNull().alias("is_belgian_holiday"),
        "holiday_name",
        "holiday_name_nl",
        "holiday_name_fr",
    )


def dim_category(category_tree: DataFrame) -> DataFrame:
    """The taxonomy without promotion and deposit categories."""
    return category_tree.where(
        ~F.col("parent_category").isin(*EXCLUDED_PARENT_CATEGORIES)
        & ~F.col("granular_category").isin(*EXCLUDED_GRANULAR_CATEGORIES)
    ).select("granular_category", "parent_category", "group_name")


def dim_store(store_chains: DataFrame, stores_osm: DataFrame) -> DataFrame:
    """Chains with location count, modal city and province and mean coordinates.

    Locations are grouped by exact name; groups whose upper-cased name equals
    a chain's belong to it, and the largest group (then the lowest name) wins,
    so the one-row-per-chain grain holds even with case variants.
    """
    groups = stores_osm.groupBy("store_name").agg(
        F.count(F.lit(1)).alias("location_count"),
        F.mode("city", True).alias("typical_city"),
        F.mode("province", True).alias("typical_province"),
        F.avg("latitude").alias("avg_latitude"),
        F.avg("longitude").alias("avg_longitude"),
    )
    best = Window.partitionBy("chain_key").orderBy(F.desc("location_count"), F.asc("store_name"))
    winners = (
        groups.withColumn("chain_key", F.upper("store_name"))
        .withColumn("rn", F.row_number().over(best))
        .where("rn = 1")
        .drop("rn", "store_name")
    )
    chains = store_chains.withColumn("chain_key", F.upper("store_name"))
    return chains.join(winners, "chain_key", "left").select(
        "store_name",
        "retailer_group",
        "store_type",
        "is_discounter",
        "location_count",
        "typical_city",
        "typical_province",
        "avg_latitude",
        "avg_longitude",
    )


def first_master_rows(brand_master: DataFrame) -> DataFrame:
    """One brand_master row per master_brand: the first by manufacturer, then retailer_owner, NULLs first."""
    order = Window.partitionBy("master_brand").orderBy(
        F.asc_nulls_first("manufacturer"), F.asc_nulls_first("retailer_owner")
    )
    return brand_master.withColumn("rn", F.row_number().over(order)).where("rn = 1").drop("rn")


def curated_brands(brand_master: DataFrame) -> DataFrame:
    """Ownership of each curated brand, one row per name; missing values become false or ''."""
    return first_master_rows(brand_master).select(
        F.col("master_brand").alias("brand_name"),
        F.coalesce("is_private_label", F.lit(False)).alias("is_private_label"),
        F.coalesce("retailer_owner", F.lit("")).alias("retailer_owner"),
        F.coalesce("manufacturer", F.lit("")).alias("manufacturer"),
    )


def dim_brand(brand_master: DataFrame, brands_off: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """Curated and observed brands with ownership and catalogue attributes.

    The curated lookup joins case-sensitively; the catalogue joins ignoring
    case, keeping its largest variant so each brand stays one row.
    """
    lookup = curated_brands(brand_master)
    seen = staged_lines.where(is_filled("normalized_brand")).select(
        F.col("normalized_brand").alias("brand_name")
    )
    names = lookup.select("brand_name").unionByName(seen).distinct()
    off_order = Window.partitionBy("brand_key").orderBy(F.desc("product_count"), F.asc("brand_name"))
    off = (
        brands_off.withColumn("brand_key", F.lower("brand_name"))
        .withColumn("rn", F.row_number().over(off_order))
        .where("rn = 1")
        .select(
            "brand_key",
            F.col("product_count").alias("off_product_count"),
            "typical_nutriscore",
            "typical_nova_group",
            F.col("typical_category").alias("off_category"),
        )
    )
    return (
        names.join(lookup, "brand_name", "left")
        .withColumn("brand_key", F.lower("brand_name"))
        .join(off, "brand_key", "left")
        .select(
            "brand_name",
            F.coalesce("is_private_label", F.lit(False)).alias("is_private_label"),
            F.coalesce("retailer_owner", F.lit("")).alias("retailer_owner"),
            F.coalesce("manufacturer", F.lit("")).alias("manufacturer"),
            "off_product_count",
            "typical_nutriscore",
            "typical_nova_group",
            "off_category",
        )
    )


def user_activity(staged_lines: DataFrame) -> DataFrame:
    """Per user id: receipts, lines, first and last purchase date and stores visited."""
    return staged_lines.groupBy("user_id").agg(
        F.count_distinct("receipt_id").alias("total_receipts"),
        F.count(F.lit(1)).alias("total_items"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
        F.count_distinct("store_name").alias("distinct_stores"),
    )


def pseudonym(user_id: F.Column) -> F.Column:
    """Pseudonymous panelist key: lower-case hex MD5 of the id as text."""
    return F.md5(user_id.cast("string"))


def dim_user(users: DataFrame, staged_lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per staged user row with activity totals, weight 1.0 and an active flag.

    Activity is aggregated to user grain before the join, so the join moves
    one row per user rather than every line.
    """
    activity = user_activity(staged_lines)
    cutoff = F.date_sub(F.lit(as_of), ACTIVE_DAYS)
    return users.join(activity, "user_id", "left").select(
        pseudonym(F.col("user_id")).alias("user_key"),
        "user_id",
        "gender",
        F.col("user_created_at").alias("signup_date"),
        F.coalesce("total_receipts", F.lit(0)).cast("bigint").alias("total_receipts"),
        F.coalesce("total_items", F.lit(0)).cast("bigint").alias("total_items"),
        "first_transaction_date",
        "last_transaction_date",
        F.coalesce("distinct_stores", F.lit(0)).cast("bigint").alias("distinct_stores"),
        F.lit(1.0).alias("panel_weight"),
        F.coalesce(F.col("last_transaction_date") >= cutoff, F.lit(False)).alias("is_active"),
    )
