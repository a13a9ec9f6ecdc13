"""Shopper-insight jobs: each writes its table under the session's output folder and returns it.

Brand figures use resolved brands, so spelling variants that the matcher is
sure of count as one brand.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import metrics, panel_trends, reach, shopper_insights
from basketlens.plans.models import DEFAULT_AS_OF, PanelModels, stored_resolved_models
from basketlens.plans.stored import store_model, store_table, stored_model
from basketlens.session import run_scratch


def basket_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories bought together on one receipt, with confidence and lift."""
    return shopper_insights.basket_affinity(PanelModels(spark, data_dir).fact_transactions)


def late_data_restatement(
    spark: SparkSession, data_dir: str, delivered_at: dt.datetime = shopper_insights.DEFAULT_DELIVERED_AT
) -> DataFrame:
    """What late lines have changed in each month and category since the last delivery."""
    return shopper_insights.late_data_restatement(PanelModels(spark, data_dir).fact_transactions, delivered_at)


def category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers of each category per month, per quarter and per year up to each month."""
    return reach.category_reach(PanelModels(spark, data_dir).enriched_transactions)


def daily_price_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per day and price, stored by month."""
    counts = metrics.daily_price_counts(PanelModels(spark, data_dir).fact_transactions)
    return store_model(spark, data_dir, "daily_price_counts", counts, monthly=True)


def reference_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference prices at the start of each month, from the stored daily counts; these are built first if there are none."""
    counts = stored_model(spark, data_dir, "daily_price_counts", daily_price_counts)
    return metrics.reference_price_history(counts)


def panel_retention(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly cohorts of new panelists and how many still scan receipts."""
    fact = PanelModels(spark, data_dir, as_of).fact_transactions
    return store_table(spark, shopper_insights.panel_retention(fact, as_of), "insights", "panel_retention")


def brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers' moves between the brands of a category from quarter to quarter."""
    with run_scratch(spark, "brand_switching") as scratch:
        fact = stored_resolved_models(PanelModels(spark, data_dir), scratch).fact_transactions
        return store_table(spark, shopper_insights.brand_switching(fact), "insights", "brand_switching")


def owner_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly market share of manufacturers and of retailers' private labels."""
    with run_scratch(spark, "owner_market_share") as scratch:
        models = stored_resolved_models(PanelModels(spark, data_dir), scratch)
        enriched = models.materialize("enriched_transactions", f"{scratch}/enriched_transactions")
        return store_table(spark, shopper_insights.owner_market_share(enriched), "insights", "owner_market_share")


def store_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price of the same branded product in each store, against the cheapest."""
    with run_scratch(spark, "store_price_comparison") as scratch:
        fact = stored_resolved_models(PanelModels(spark, data_dir), scratch).fact_transactions
        return store_table(
            spark, shopper_insights.store_price_comparison(fact), "insights", "store_price_comparison"
        )


def repeated_receipt_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which completed receipts repeat the scan of the same paper receipt."""
    return panel_trends.repeated_receipt_scans(PanelModels(spark, data_dir).stg_receipts)


def _from_resolved_lines(
    spark: SparkSession, data_dir: str, name: str, build: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Store what ``build`` makes of the fact lines with resolved brands, which are written once for it to read."""
    with run_scratch(spark, name) as scratch:
        models = stored_resolved_models(PanelModels(spark, data_dir), scratch)
        fact = models.materialize("fact_transactions", f"{scratch}/fact_transactions")
        return store_table(spark, build(fact), "insights", name)


def brand_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What has driven each brand's spend over the last year: panel, penetration, frequency or basket."""
    return _from_resolved_lines(spark, data_dir, "brand_growth_drivers", panel_trends.brand_growth_drivers)


def share_change_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly changes of brand shares per quarter, and whether the panel is large enough to prove them."""
    return _from_resolved_lines(spark, data_dir, "share_change_significance", panel_trends.share_change_significance)


def grocery_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index of each parent category over matched products."""
    return _from_resolved_lines(spark, data_dir, "grocery_price_index", panel_trends.grocery_price_index)


def launch_trial_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial and repeat buyers of newly launched brands, every 28 days since launch."""
    return _from_resolved_lines(spark, data_dir, "launch_trial_repeat", panel_trends.launch_trial_repeat)


def disclosure_safe_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly brand figures per store in which no row shows what only a few households bought."""
    return _from_resolved_lines(spark, data_dir, "disclosure_safe_extract", panel_trends.disclosure_safe_extract)
