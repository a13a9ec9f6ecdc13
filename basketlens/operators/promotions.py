"""Promotion detection against reference prices, and the monthly promotion mart."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.numeric import MONEY, exact, mean_of_micro, micro, percent


def flag_promotions(fact: DataFrame, reference: DataFrame, min_drop: float = 0.2) -> DataFrame:
    """Priced fact lines of groups with a reference price, flagged when at least ``min_drop`` under the median.

    The group match treats NULL stores as equal. The comparison and the drop
    percentage are computed on exact decimals, so a line exactly at the
    threshold is flagged.
    """
    ref = reference.select(
        F.col("brand_name").alias("r_brand"),
        F.col("store_name").alias("r_store"),
        F.col("granular_category").alias("r_category"),
        "median_unit_price",
    )
    cond = (
        (F.col("brand_name") == F.col("r_brand"))
        & F.col("store_name").eqNullSafe(F.col("r_store"))
        & (F.col("granular_category") == F.col("r_category"))
    )
    joined = fact.where(F.col("unit_price").isNotNull()).join(ref, cond, "inner")
    median, price = exact("median_unit_price"), exact("unit_price")
    keep = F.lit(Decimal(1) - Decimal(str(min_drop))).cast(MONEY)
    return joined.select(
        "transaction_id",
        "date_key",
        "brand_name",
        "store_name",
        "granular_category",
        "unit_price",
        "median_unit_price",
        percent(median - price, median, 2).alias("price_drop_pct"),
        (price <= keep * median).alias("is_promotion"),
    )


def promo_intelligence(flagged: DataFrame) -> DataFrame:
    """Monthly share of priced lines sold well under reference, per brand and category."""
    drop = F.when(F.col("is_promotion"), micro("price_drop_pct"))
    agg = flagged.groupBy(
        F.date_format("date_key", "yyyy-MM").alias("year_month"), "brand_name", "granular_category"
    ).agg(
        F.count(F.lit(1)).alias("priced_lines"),
        F.count_if(F.col("is_promotion")).alias("promo_lines"),
        F.sum(drop).alias("drop_sum"),
        F.count(drop).alias("drop_n"),
    )
    return agg.select(
        "year_month",
        "brand_name",
        "granular_category",
        "priced_lines",
        "promo_lines",
        percent("promo_lines", "priced_lines", 2).alias("promo_line_pct"),
        mean_of_micro("drop_sum", "drop_n", 2).alias("avg_promo_drop_pct"),
    )
