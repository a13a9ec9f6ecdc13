"""Staging: typed, trimmed and filtered views of the raw operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.text import is_filled

# Legacy parent-category codes still found on older lines, and the labels
# that replaced them.
LEGACY_PARENT_CATEGORIES = {
    "ALCOHOL": "Alcohol (Beer, Cider, Wine, Whisky, Vodka, Gin, Cava, Champagne)",
    "MEAT_FISH": "Meat & Poultry (Raw)",
}

# Parent categories that are not products: promotions and bottle deposits.
EXCLUDED_PARENT_CATEGORIES = ("Promos & Discounts", "Deposits (Statiegeld/Vidange)")

# Granular categories that are not products.
EXCLUDED_GRANULAR_CATEGORIES = (
    "Discount",
    "Coupon",
    "Loyalty Discount",
    "Promotional Offer",
    "Multi-Buy Deal",
    "Bottle Deposit",
    "Can Deposit",
    "Crate Deposit",
    "Deposit Refund",
)

COMPLETED = "COMPLETED"


def completed_receipt_ids(receipts: DataFrame) -> DataFrame:
    """Ids of receipts whose upper-cased, untrimmed status is COMPLETED."""
    return receipts.where(F.upper("status") == COMPLETED).select(F.col("id").alias("receipt_id"))


def migrate_legacy_categories(category: str = "category") -> F.Column:
    """Parent label of a line: legacy codes (compared untrimmed) mapped, anything else trimmed."""
    expr = F.trim(F.col(category))
    for code, label in reversed(list(LEGACY_PARENT_CATEGORIES.items())):
        expr = F.when(F.col(category) == code, F.lit(label)).otherwise(expr)
    return expr


def is_product_line() -> F.Column:
    """True for lines that are products: not a deposit, and with a known, non-promotional category.

    A NULL parent or granular category drops the line, as SQL ``NOT IN`` would.
    """
    return (
        ~F.col("is_deposit")
        & F.col("parent_category").isNotNull()
        & ~F.col("parent_category").isin(*EXCLUDED_PARENT_CATEGORIES)
        & F.col("granular_category").isNotNull()
        & ~F.col("granular_category").isin(*EXCLUDED_GRANULAR_CATEGORIES)
    )


def stage_lines(lines: DataFrame) -> DataFrame:
    """Type, trim and default raw lines, then keep product lines (no receipt filter)."""
    staged = lines.select(
        F.col("id").alias("transaction_id"),
        "user_id",
        "receipt_id",
        F.trim("store_name").alias("store_name"),
        F.trim("item_name").alias("item_name"),
        "item_price",
        F.coalesce(F.col("quantity"), F.lit(1)).alias("quantity"),
        "unit_price",
        F.trim("normalized_name").alias("normalized_name"),
        F.trim("normalized_brand").alias("normalized_brand"),
        F.coalesce(F.col("is_premium"), F.lit(False)).alias("is_premium"),
        F.coalesce(F.col("is_discount"), F.lit(False)).alias("is_discount"),
        F.coalesce(F.col("is_deposit"), F.lit(False)).alias("is_deposit"),
        migrate_legacy_categories().alias("parent_category"),
        F.trim("granular_category").alias("granular_category"),
        "health_score",
        F.trim("unit_of_measure").alias("unit_of_measure"),
        "weight_or_volume",
        "price_per_unit_measure",
        F.col("date").alias("transaction_date"),
        "created_at",
    )
    return staged.where(is_product_line())


def stg_transactions(receipt_lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Product lines of completed receipts, trimmed, typed and defaulted.

    A semi join keeps each line at most once even if a receipt id repeated;
    repeated lines stay repeated and negative prices are kept.
    """
    kept = receipt_lines.join(completed_receipt_ids(receipts), "receipt_id", "left_semi")
    return stage_lines(kept)


def stg_receipts(receipts: DataFrame) -> DataFrame:
    """Completed receipts with trimmed text, savings defaulted to 0 and status upper-cased."""
    return receipts.where(F.upper("status") == COMPLETED).select(
        F.col("id").alias("receipt_id"),
        "user_id",
        F.trim("store_name").alias("store_name"),
        "receipt_date",
        F.trim("receipt_time").alias("receipt_time"),
        "total_amount",
        F.trim("payment_method").alias("payment_method"),
        F.coalesce(F.col("total_savings"), F.lit(0.0)).alias("total_savings"),
        F.trim("store_branch").alias("store_branch"),
        F.upper("status").alias("status"),
        F.trim("source").alias("source"),
        "created_at",
    )


def stg_users(app_users: DataFrame, user_profiles: DataFrame) -> DataFrame:
    """Users with their profile gender (joined on the firebase uid); names are dropped."""
    profiles = user_profiles.select(
        F.col("user_id").alias("firebase_uid"),
        F.upper(F.trim("gender")).alias("gender"),
        F.col("created_at").alias("profile_created_at"),
    )
    return app_users.join(profiles, "firebase_uid", "left").select(
        F.col("id").alias("user_id"),
        "firebase_uid",
        "email",
        "gender",
        F.col("created_at").alias("user_created_at"),
        "profile_created_at",
    )


def stg_stores_osm(raw_locations: DataFrame) -> DataFrame:
    """Locations with coordinates and a name ('' passes), text trimmed, phone dropped."""
    kept = raw_locations.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("store_name").isNotNull()
    )
    return kept.select(
        "osm_id",
        "osm_type",
        F.trim("store_name").alias("store_name"),
        F.trim("branch").alias("branch"),
        F.trim("brand").alias("brand"),
        "latitude",
        "longitude",
        F.trim("street").alias("street"),
        F.trim("housenumber").alias("housenumber"),
        F.trim("postcode").alias("postcode"),
        F.trim("city").alias("city"),
        F.trim("province").alias("province"),
        F.trim("opening_hours").alias("opening_hours"),
    )


def stg_brands_off(raw_catalogue: DataFrame) -> DataFrame:
    """Per catalogue brand (trimmed, case-sensitive): product count and modal attributes.

    ``mode`` ignores NULLs, counts '' as a value and, being deterministic,
    returns the lowest of tied values.
    """
    brand = F.trim("primary_brand")
    return (
        raw_catalogue.where(is_filled(brand))
        .groupBy(brand.alias("brand_name"))
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.mode("nutriscore", True).alias("typical_nutriscore"),
            F.mode("nova_group", True).alias("typical_nova_group"),
            F.mode("off_category", True).alias("typical_category"),
        )
    )
