"""Lookups built from raw names: private labels, store chains, brand seeds and brand worklists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.text import is_filled, strip_ws

# Reviewed strings that are not brands and are never matched.
DEFAULT_IGNORED_BRANDS = ("n/a", "?", "-", "merk onbekend", "geen merk", "marque inconnue")


def raw_line_brands(receipt_lines: DataFrame) -> DataFrame:
    """Distinct raw brands of receipt lines, neither NULL nor '', untrimmed and case-sensitive."""
    return (
        receipt_lines.where(is_filled("normalized_brand"))
        .select(F.col("normalized_brand").alias("brand_name"))
        .distinct()
    )


def private_label_rules(brand_master: DataFrame) -> DataFrame:
    """One rule per lower-cased private-label name: the lowest (name, owner) of the curated rows."""
    rules = brand_master.where(F.col("is_private_label") == F.lit(True)).select(
        F.lower("master_brand").alias("rule_key"),
        F.struct(
            F.col("master_brand").alias("name"),
            F.coalesce("retailer_owner", F.lit("")).alias("owner"),
        ).alias("rule"),
    )
    return rules.groupBy("rule_key").agg(F.min("rule").alias("rule"))


def classify_private_label(brands: DataFrame, brand_master: DataFrame) -> DataFrame:
    """Private-label flag and owning retailer per brand, by case-insensitive equality with a rule.

    No trimming and no substring matching. The rules are a curated list, so
    they are broadcast.
    """
    rules = private_label_rules(brand_master)
    joined = brands.withColumn("rule_key", F.lower("brand_name")).join(
        F.broadcast(rules), "rule_key", "left"
    )
    return joined.select(
        "brand_name",
        F.col("rule").isNotNull().alias("is_private_label"),
        F.coalesce(F.col("rule.owner"), F.lit("")).alias("retailer_owner"),
    )


def build_store_lookup(receipts: DataFrame, store_chains: DataFrame) -> DataFrame:
    """Store lookup over raw receipt store names (any status); unknown chains are 'Unknown'."""
    names = receipts.where(is_filled("store_name")).select("store_name").distinct()
    joined = names.join(F.broadcast(store_chains), "store_name", "left")
    return joined.select(
        "store_name",
        F.coalesce("retailer_group", F.lit("Unknown")).alias("retailer_group"),
        F.coalesce("store_type", F.lit("Unknown")).alias("store_type"),
        F.coalesce("is_discounter", F.lit(False)).alias("is_discounter"),
    ).orderBy("store_name")


def build_brand_lookup(
    receipt_lines: DataFrame, raw_catalogue: DataFrame, brand_master: DataFrame
) -> DataFrame:
    """Brand lookup: distinct line and catalogue brands, classified, with an empty manufacturer."""
    catalogue = raw_catalogue.where(is_filled("primary_brand")).select(
        F.col("primary_brand").alias("brand_name")
    )
    names = raw_line_brands(receipt_lines).unionByName(catalogue).distinct()
    classified = classify_private_label(names, brand_master)
    return classified.select(
        "brand_name", "is_private_label", "retailer_owner", F.lit("").alias("manufacturer")
    ).orderBy("brand_name")


def brand_activity(receipt_lines: DataFrame) -> DataFrame:
    """Raw brands by line count and distinct buyers, busiest first."""
    return (
        receipt_lines.where(is_filled("normalized_brand"))
        .groupBy(F.col("normalized_brand").alias("brand_name"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.count_distinct("user_id").alias("unique_buyers"),
        )
        .orderBy(F.desc("transaction_count"), F.asc("brand_name"))
    )


def unmatched_brands(receipt_lines: DataFrame, brand_master: DataFrame) -> DataFrame:
    """Raw line brands that equal no curated master brand exactly, in code-point order."""
    curated = brand_master.select(F.col("master_brand").alias("brand_name"))
    return raw_line_brands(receipt_lines).join(curated, "brand_name", "left_anti").orderBy("brand_name")


def ignore_key(c: F.Column) -> F.Column:
    return F.lower(strip_ws(c))


def drop_ignored_brands(brands: DataFrame, ignore: tuple[str, ...] | list[str] = DEFAULT_IGNORED_BRANDS) -> DataFrame:
    """Brands whose lower-cased, stripped text is not on the ignore list (treated the same way)."""
    keys = sorted({entry.strip().lower() for entry in ignore})
    if not keys:
        return brands
    return brands.where(~ignore_key(F.col("brand_name")).isin(keys))
