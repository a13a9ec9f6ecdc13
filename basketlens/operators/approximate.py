"""Sketch-based approximations for dashboards over very large panels and windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.text import is_filled
from basketlens.operators.metrics import DEFAULT_AS_OF, reference_price_lines

# HLL sketch size (log2 of registers): 2^14 registers give about 0.8% relative
# standard error; small groups stay in the sketch's exact list/set mode.
REACH_LG_CONFIG_K = 14

# Rank accuracy of the percentile sketches: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10000


def approx_brand_reach(enriched: DataFrame, lg_config_k: int = REACH_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct buyers and exact line counts per month and brand.

    Mergeable HLL sketches are built map-side and merged per group, so a hot
    brand costs one sketch, never its set of buyers.
    """
    return (
        enriched.where(is_filled("brand_name"))
        .groupBy("year_month", "brand_name")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("user_key", lg_config_k)).cast("double").alias("approx_buyers"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def approx_reference_prices(
    fact: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    days: int = 90,
    min_obs: int = 3,
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Sketch median and 90th percentile of unit prices per brand, store and category."""
    keys = ["brand_name", "store_name", "granular_category"]
    stats = reference_price_lines(fact, as_of, days).groupBy(*keys).agg(
        F.percentile_approx("unit_price", [0.5, 0.9], accuracy).alias("q"),
        F.avg("unit_price").alias("avg_unit_price"),
        F.count(F.lit(1)).alias("observation_count"),
    )
    return stats.where(F.col("observation_count") >= min_obs).select(
        *keys,
        F.col("q")[0].alias("approx_median_unit_price"),
        F.col("q")[1].alias("approx_p90_unit_price"),
        "avg_unit_price",
        "observation_count",
    )
