"""Census weighting of panelists and weighted penetration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.panel import penetration
from basketlens.functions.text import is_filled

# Population shares per gender cell used to weight the panel.
DEFAULT_CENSUS = {"MALE": 0.49, "FEMALE": 0.51}


def census_frame(spark: SparkSession, census: dict[str, float]) -> DataFrame:
    return spark.createDataFrame(
        [(k, float(v)) for k, v in sorted(census.items())], "gender string, population_share double"
    )


def panel_weights(users: DataFrame, census: DataFrame) -> DataFrame:
    """Weight = population share / panel share of the user's census cell; 1.0 outside the cells.

    Users are reduced to one row each (lowest gender) before any join. The
    cell table has one row per census cell, so its single-partition total
    is bounded by the census, not the panel.
    """
    per_user = users.groupBy("user_key").agg(F.min("gender").alias("gender"))
    cells = (
        per_user.join(F.broadcast(census), "gender", "inner")
        .groupBy("gender", "population_share")
        .agg(F.count(F.lit(1)).alias("cell_users"))
    )
    everyone = Window.partitionBy()
    weights = cells.select(
        "gender",
        (
            F.col("population_share")
            * F.sum("cell_users").over(everyone).cast("double")
            / F.col("cell_users").cast("double")
        ).alias("cell_weight"),
    )
    return per_user.join(F.broadcast(weights), "gender", "left").select(
        "user_key", "gender", F.coalesce("cell_weight", F.lit(1.0)).alias("panel_weight")
    )


def _buyers_and_weight(buyers: DataFrame, keys: list[str], count: str, weight: str) -> DataFrame:
    """Number and summed weight of buyers per key.

    Buyers are counted per weight first. There is one weight per census cell, and
    the few products are added in order, so the sum is the same on every run.
    """
    per_weight = buyers.groupBy(*keys, "panel_weight").agg(F.count(F.lit(1)).alias("n"))
    cells = F.array_sort(F.collect_list(F.struct("panel_weight", "n")))
    total = F.aggregate(cells, F.lit(0.0), lambda acc, c: acc + c["panel_weight"] * c["n"])
    return per_weight.groupBy(*keys).agg(F.sum("n").alias(count), total.alias(weight))


def weighted_category_performance(enriched: DataFrame, weights: DataFrame) -> DataFrame:
    """Weighted and unweighted penetration per month, category, store and brand (NULL month excluded).

    Each buyer is counted once per cell and once per month before weights are
    summed, so repeated lines never inflate a weight.
    """
    keys = ["year_month", "granular_category", "store_name", "brand_name"]
    w = weights.select("user_key", "panel_weight")
    dated = enriched.where(F.col("year_month").isNotNull())
    buyers = (
        dated.where(is_filled("brand_name")).select(*keys, "user_key").distinct()
        .join(w, "user_key", "left")
    )
    cells = _buyers_and_weight(buyers, keys, "unique_buyers", "weighted_buyers")
    panelists = dated.select("year_month", "user_key").distinct().join(w, "user_key", "left")
    month = _buyers_and_weight(panelists, ["year_month"], "panel_size", "weighted_panel")
    joined = cells.join(month, "year_month", "left")
    return joined.select(
        *keys,
        "unique_buyers",
        "weighted_buyers",
        "weighted_panel",
        penetration("unique_buyers", "panel_size").alias("penetration_pct"),
        F.round(
            F.when(F.col("weighted_panel") != 0, F.lit(100.0) * F.col("weighted_buyers") / F.col("weighted_panel")),
            2,
        ).alias("weighted_penetration_pct"),
    )
