"""The line-grain fact and its star-joined, enriched view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.text import is_filled


def fact_transactions(staged_lines: DataFrame, users: DataFrame) -> DataFrame:
    """Staged lines of known panelists, user id swapped for the pseudonymous key.

    An inner join: lines of unknown users vanish. The user side is one or a
    few rows per user; a hot user on the line side is split by adaptive skew
    handling rather than landing in one task.
    """
    keys = users.select("user_id", "user_key", "panel_weight")
    return _fact_columns(staged_lines.join(keys, "user_id", "inner"))


def fact_by_receipt(staged_lines: DataFrame, users: DataFrame) -> DataFrame:
    """The same fact for lines that are laid out by receipt: none of them is moved.

    Only the distinct pairs of receipt and user, a small part of the lines, go to the
    users and come back with their keys. No task holds all lines of a user.
    """
    pairs = staged_lines.select("receipt_id", "user_id").distinct()
    keyed = pairs.join(users.select("user_id", "user_key", "panel_weight"), "user_id")
    by_receipt = keyed.groupBy("receipt_id").agg(F.collect_list(F.struct("user_id", "user_key", "panel_weight")).alias("users"))
    own = F.filter("users", lambda u: u["user_id"] == F.col("user_id"))
    joined = staged_lines.join(by_receipt, "receipt_id").withColumn("user", F.explode(own))
    return _fact_columns(joined.select(*staged_lines.columns, "user.user_key", "user.panel_weight"))


def _fact_columns(lines: DataFrame) -> DataFrame:
    return lines.select(
        "transaction_id",
        F.col("transaction_date").alias("date_key"),
        "store_name",
        F.col("normalized_brand").alias("brand_name"),
        "granular_category",
        "parent_category",
        "user_key",
        "receipt_id",
        "item_price",
        "quantity",
        "unit_price",
        "price_per_unit_measure",
        "health_score",
        "weight_or_volume",
        "unit_of_measure",
        "is_premium",
        "is_discount",
        "item_name",
        "normalized_name",
        "panel_weight",
        "created_at",
    )


ENRICHED_COLUMNS = (
    "transaction_id", "date_key", "receipt_id", "user_key", "item_price", "quantity",
    "unit_price", "price_per_unit_measure", "health_score", "is_premium", "is_discount",
    "panel_weight", "store_name", "brand_name", "granular_category", "parent_category",
    "year_month", "year", "month_number", "month_name", "quarter_number", "week_of_year",
    "is_weekend", "is_belgian_holiday", "retailer_group", "store_type", "is_discounter",
    "is_private_label", "brand_retailer_owner", "manufacturer", "group_name",
)


def enrich_transactions(
    fact: DataFrame,
    calendar: DataFrame,
    stores: DataFrame,
    brands: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Star join of every fact line to its calendar, store, brand and category attributes.

    Four left joins on unique keys, so no line is lost or repeated. ``stores``,
    ``brands`` (see ``curated_brands``) and ``categories`` are the curated lists
    themselves, whose sizes the planner knows and checks before it broadcasts them.
    A brand that is not curated is no private label and has no owner; lines without
    a brand have no brand attributes at all.
    """
    time_attrs = calendar.select(
        "date_key", "year_month", "year", "month_number", "month_name", "quarter_number",
        "week_of_year", "is_weekend", "is_belgian_holiday",
    )
    store_attrs = stores.select("store_name", "retailer_group", "store_type", "is_discounter")
    defaults = {"is_private_label": F.lit(False), "brand_retailer_owner": F.lit(""), "manufacturer": F.lit("")}
    brand_attrs = brands.withColumnRenamed("retailer_owner", "brand_retailer_owner").select("brand_name", *defaults)
    category_attrs = categories.select("granular_category", "group_name")
    enriched = (
        fact.join(F.broadcast(time_attrs), "date_key", "left")
        .join(store_attrs, "store_name", "left")
        .join(brand_attrs, "brand_name", "left")
        .join(category_attrs, "granular_category", "left")
    )
    filled = {
        name: F.coalesce(F.col(name), F.when(is_filled("brand_name"), default)) for name, default in defaults.items()
    }
    return enriched.withColumns(filled).select(*ENRICHED_COLUMNS)
