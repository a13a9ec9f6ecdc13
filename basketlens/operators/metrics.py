"""Panel metrics: panel size, purchase frequency, and reference prices of one date or of many."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.numeric import unrounded_ratio
from basketlens.functions.text import is_filled

DEFAULT_AS_OF = dt.date(2026, 7, 1)


def branded(lines: DataFrame) -> DataFrame:
    """Lines whose brand is neither NULL nor ''."""
    return lines.where(is_filled("brand_name"))


def panel_size(enriched: DataFrame) -> DataFrame:
    """Active panelists per month (NULL month included): distinct users with any enriched line."""
    return enriched.groupBy("year_month").agg(F.count_distinct("user_key").alias("panel_size"))


def purchase_frequency(enriched: DataFrame) -> DataFrame:
    """Buyers, trips and trips per buyer per month, category, store and brand.

    Trips are first reduced to distinct (cell, buyer, receipt) keys, which the
    partial aggregation collapses map-side, then counted per cell.
    """
    keys = ["year_month", "granular_category", "store_name", "brand_name"]
    trips = branded(enriched).select(*keys, "user_key", "receipt_id").distinct()
    per_cell = trips.groupBy(*keys).agg(
        F.count_distinct("user_key").alias("unique_buyers"),
        F.count(F.lit(1)).alias("total_trips"),
    )
    return per_cell.select(
        *keys,
        "unique_buyers",
        "total_trips",
        unrounded_ratio("total_trips", "unique_buyers").alias("avg_trips_per_buyer"),
    )


def reference_price_lines(
    fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 90
) -> DataFrame:
    """Branded, positively priced fact lines of the trailing window (no upper date bound)."""
    return fact.where(
        is_filled("brand_name")
        & (F.col("unit_price") > 0)
        & (F.col("date_key") >= F.date_sub(F.lit(as_of), days))
    )


def reference_prices(
    fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 90, min_obs: int = 3
) -> DataFrame:
    """Exact price statistics per brand, store and category with at least ``min_obs`` lines.

    The window filter runs before the aggregation so the exact medians only
    hold the values of the window.
    """
    keys = ["brand_name", "store_name", "granular_category"]
    stats = reference_price_lines(fact, as_of, days).groupBy(*keys).agg(
        F.median("unit_price").alias("median_unit_price"),
        F.avg("unit_price").alias("avg_unit_price"),
        F.stddev_samp("unit_price").alias("stddev_unit_price"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.count(F.lit(1)).alias("observation_count"),
        F.median("price_per_unit_measure").alias("median_price_per_unit_measure"),
        F.avg("price_per_unit_measure").alias("avg_price_per_unit_measure"),
    )
    return stats.where(F.col("observation_count") >= min_obs)


PRICE_GROUP = ("brand_name", "store_name", "granular_category")
PRICES = ("unit_price", "price_per_unit_measure")


def daily_price_counts(fact: DataFrame) -> DataFrame:
    """How many branded, positively priced lines of a day carry each price: column ``lines``.

    Counts of several days add up, so the exact median of any window can be taken
    from them without another look at the lines.
    """
    priced = fact.where(is_filled("brand_name") & (F.col("unit_price") > 0) & F.col("date_key").isNotNull())
    month = F.date_format("date_key", "yyyy-MM").alias("year_month")
    return priced.groupBy(month, "date_key", *PRICE_GROUP, *PRICES).agg(F.count(F.lit(1)).alias("lines"))


def reference_price_history(counts: DataFrame, days: int = 90, min_obs: int = 3) -> DataFrame:
    """Reference prices as they stood on the first day of each month, from ``daily_price_counts``.

    The window of a date holds the ``days`` days before it. The last date is the first
    one after all counted days. Groups with fewer than ``min_obs`` lines are left out.
    """
    group = ["as_of", *PRICE_GROUP]
    last = counts.agg(F.add_months(F.trunc(F.max("date_key"), "month"), 1).alias("last"))
    next_month = F.add_months(F.trunc("date_key", "month"), 1)
    # A day counts for every first of a month within ``days`` days after it.
    dates = F.sequence(next_month, F.greatest(next_month, F.date_add("date_key", days)), F.expr("INTERVAL 1 MONTH"))
    windows = (
        counts.select("date_key", *PRICE_GROUP, *PRICES, "lines", F.explode(dates).alias("as_of"))
        .where(F.col("as_of") <= F.date_add("date_key", days))
        .join(last, F.col("as_of") <= F.col("last"))
        .groupBy(*group, *PRICES)
        .agg(F.sum("lines").alias("lines"))
    )
    # Squares are summed around the lowest price of the group, where they stay small and exact.
    above = F.col("unit_price") - F.min("unit_price").over(Window.partitionBy(*group))
    n = F.sum("lines")
    spread = F.sum(F.col("lines") * F.col("above") ** 2) - F.sum(F.col("lines") * F.col("above")) ** 2 / n
    measured = F.when(F.col("price_per_unit_measure").isNotNull(), F.col("lines"))
    stats = windows.withColumn("above", above).groupBy(*group).agg(
        F.percentile("unit_price", 0.5, F.col("lines")).alias("median_unit_price"),
        (F.sum(F.col("unit_price") * F.col("lines")) / n).alias("avg_unit_price"),
        F.when(n > 1, F.sqrt(F.greatest(spread, F.lit(0.0)) / (n - 1))).alias("stddev_unit_price"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        n.alias("observation_count"),
        F.percentile("price_per_unit_measure", 0.5, F.col("lines")).alias("median_price_per_unit_measure"),
        (F.sum(F.col("price_per_unit_measure") * F.col("lines")) / F.sum(measured)).alias("avg_price_per_unit_measure"),
    )
    return stats.where(F.col("observation_count") >= min_obs)
