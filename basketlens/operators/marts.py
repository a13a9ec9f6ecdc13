"""Marts: the flagship category performance table, the daily mart and panel health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.numeric import (
    exact_sum,
    exact_sum_where,
    from_micro,
    mean_of_micro,
    percent,
    ratio,
    round_micro,
    unrounded_ratio,
)
from basketlens.functions.panel import penetration, share
from basketlens.functions.text import is_filled
from basketlens.operators.metrics import branded, panel_size

CELL_KEYS = (
    "year_month", "granular_category", "parent_category", "group_name", "store_name",
    "retailer_group", "store_type", "is_discounter", "brand_name", "is_private_label",
    "brand_retailer_owner", "manufacturer",
)

CATEGORY_PERFORMANCE_COLUMNS = CELL_KEYS + (
    "unique_buyers", "panel_size", "penetration_pct", "purchase_frequency",
    "avg_spend_per_buyer", "total_spend", "total_units", "avg_unit_price",
    "avg_price_per_unit_measure", "category_share_pct", "premium_spend_pct", "discount_pct",
    "avg_health_score", "total_transactions",
)


def cell_measures(lines: DataFrame, keys: tuple[str, ...] = CELL_KEYS) -> DataFrame:
    """Exact additive measures and distinct counts per cell."""
    return lines.groupBy(*keys).agg(
        F.count_distinct("user_key").alias("unique_buyers"),
        F.count_distinct("receipt_id").alias("total_trips"),
        exact_sum("item_price").alias("spend"),
        F.sum("quantity").alias("total_units"),
        exact_sum("unit_price").alias("unit_price_sum"),
        F.count("unit_price").alias("unit_price_n"),
        exact_sum("price_per_unit_measure").alias("ppu_sum"),
        F.count("price_per_unit_measure").alias("ppu_n"),
        exact_sum_where(F.col("is_premium"), "item_price").alias("premium_spend"),
        exact_sum_where(F.col("is_discount"), "item_price").alias("discount_spend"),
        exact_sum("health_score").alias("health_sum"),
        F.count("health_score").alias("health_n"),
        F.count(F.lit(1)).alias("total_transactions"),
    )


def category_spend(enriched: DataFrame) -> DataFrame:
    """Spend of all lines (branded or not, any store) per month and granular category."""
    return enriched.groupBy("year_month", "granular_category").agg(
        exact_sum("item_price").alias("category_spend")
    )


def finish_category_performance(cells: DataFrame, panel: DataFrame, totals: DataFrame) -> DataFrame:
    """Turn cell measures plus the month panel and category totals into the 14 rounded metrics.

    The panel and category totals are equi-joined, so a NULL month or
    category finds no denominator and its ratios stay NULL. Both sides hold
    one row per month (and category), a few thousand rows a year, and are
    broadcast by the planner's size check.
    """
    joined = (
        cells.join(panel.where(F.col("year_month").isNotNull()), "year_month", "left")
        .join(totals, ["year_month", "granular_category"], "left")
    )
    return joined.select(
        *CELL_KEYS,
        "unique_buyers",
        "panel_size",
        penetration("unique_buyers", "panel_size").alias("penetration_pct"),
        ratio("total_trips", "unique_buyers", 2).alias("purchase_frequency"),
        mean_of_micro("spend", "unique_buyers", 2).alias("avg_spend_per_buyer"),
        round_micro("spend", 2).alias("total_spend"),
        F.col("total_units").cast("bigint").alias("total_units"),
        mean_of_micro("unit_price_sum", "unit_price_n", 2).alias("avg_unit_price"),
        mean_of_micro("ppu_sum", "ppu_n", 2).alias("avg_price_per_unit_measure"),
        share("spend", "category_spend").alias("category_share_pct"),
        share("premium_spend", "spend").alias("premium_spend_pct"),
        share("discount_spend", "spend").alias("discount_pct"),
        mean_of_micro("health_sum", "health_n", 1).alias("avg_health_score"),
        "total_transactions",
    )


def category_performance(enriched: DataFrame, panel: DataFrame | None = None) -> DataFrame:
    """Flagship mart: 14 panel metrics per month x category x store x brand (branded lines).

    Penetration divides by the month's panel over all lines; category share
    divides by the month's category spend over all lines and stores.
    """
    panel = panel if panel is not None else panel_size(enriched)
    cells = cell_measures(branded(enriched))
    return finish_category_performance(cells, panel, category_spend(enriched))


DAILY_KEYS = (
    "date_key", "year_month", "parent_category", "group_name", "store_name",
    "retailer_group", "is_discounter", "is_weekend", "is_belgian_holiday",
)


def daily_category_store(enriched: DataFrame) -> DataFrame:
    """Daily spend, units, buyers and receipts per parent category and store; unrounded."""
    agg = enriched.groupBy(*DAILY_KEYS).agg(
        F.count_distinct("user_key").alias("unique_buyers"),
        exact_sum("item_price").alias("spend"),
        F.sum("quantity").alias("total_units"),
        exact_sum("unit_price").alias("unit_price_sum"),
        F.count("unit_price").alias("unit_price_n"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("receipt_id").alias("total_receipts"),
        exact_sum("health_score").alias("health_sum"),
        F.count("health_score").alias("health_n"),
        exact_sum_where(F.col("is_premium"), "item_price").alias("premium_spend"),
    )
    return agg.select(
        *DAILY_KEYS,
        "unique_buyers",
        from_micro("spend").alias("total_spend"),
        F.col("total_units").cast("bigint").alias("total_units"),
        unrounded_ratio(from_micro("unit_price_sum"), "unit_price_n").alias("avg_unit_price"),
        "total_transactions",
        "total_receipts",
        unrounded_ratio(from_micro("health_sum"), "health_n").alias("avg_health_score"),
        unrounded_ratio("premium_spend", "spend", 100.0).alias("premium_spend_pct"),
    )


PANEL_SUMMARY_COLUMNS = (
    "year_month", "active_panelists", "total_receipts", "total_items", "total_spend",
    "distinct_stores", "distinct_retailer_groups", "distinct_granular_categories",
    "distinct_parent_categories", "distinct_brands", "avg_receipts_per_panelist",
    "avg_items_per_panelist", "avg_spend_per_panelist", "brand_fill_rate_pct",
    "health_score_fill_rate_pct", "price_per_unit_fill_rate_pct",
)


def panel_summary_measures(enriched: DataFrame) -> DataFrame:
    """Monthly counts and sums behind the panel-health summary."""
    return enriched.groupBy("year_month").agg(
        F.count_distinct("user_key").alias("active_panelists"),
        F.count_distinct("receipt_id").alias("total_receipts"),
        F.count(F.lit(1)).alias("total_items"),
        exact_sum("item_price").alias("spend"),
        F.count_distinct("store_name").alias("distinct_stores"),
        F.count_distinct("retailer_group").alias("distinct_retailer_groups"),
        F.count_distinct("granular_category").alias("distinct_granular_categories"),
        F.count_distinct("parent_category").alias("distinct_parent_categories"),
        F.count_distinct("brand_name").alias("distinct_brands"),
        F.count_if(is_filled("brand_name")).alias("branded_lines"),
        F.count("health_score").alias("health_lines"),
        F.count("price_per_unit_measure").alias("ppu_lines"),
    )


def finish_panel_summary(measures: DataFrame) -> DataFrame:
    return measures.select(
        "year_month",
        "active_panelists",
        "total_receipts",
        "total_items",
        from_micro("spend").alias("total_spend"),
        "distinct_stores",
        "distinct_retailer_groups",
        "distinct_granular_categories",
        "distinct_parent_categories",
        "distinct_brands",
        ratio("total_receipts", "active_panelists", 1).alias("avg_receipts_per_panelist"),
        ratio("total_items", "active_panelists", 1).alias("avg_items_per_panelist"),
        mean_of_micro("spend", "active_panelists", 2).alias("avg_spend_per_panelist"),
        percent("branded_lines", "total_items", 1).alias("brand_fill_rate_pct"),
        percent("health_lines", "total_items", 1).alias("health_score_fill_rate_pct"),
        percent("ppu_lines", "total_items", 1).alias("price_per_unit_fill_rate_pct"),
    )


def panel_summary(enriched: DataFrame) -> DataFrame:
    """Monthly panel health: volume, coverage, per-panelist averages and fill rates."""
    return finish_panel_summary(panel_summary_measures(enriched))
