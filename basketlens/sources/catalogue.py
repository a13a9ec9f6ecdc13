"""Product catalogue ingest: result pages of products to one flat row per product.

The catalogue arrives as pages, each holding a list of product documents. Only
products sold in the configured country are kept; the primary brand is the
first comma-separated token of the brand text and the category is the first
category tag without its language prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.text import strip_ws

DEFAULT_COUNTRY_TAG = "en:belgium"


def select_products(pages: DataFrame, country_tag: str = DEFAULT_COUNTRY_TAG) -> DataFrame:
    """One row per product element of every page sold in ``country_tag`` (exact tag match).

    ``explode`` keeps the work parallel per page; repeated products stay repeated.
    """
    products = pages.select(F.explode("products").alias("p")).select("p.*")
    return products.where(F.coalesce(F.array_contains("countries_tags", country_tag), F.lit(False)))


def flatten_products(products: DataFrame) -> DataFrame:
    """Rename product fields to the raw catalogue columns and derive brand and category."""
    first_brand = F.get(F.split(F.col("brands"), ",", -1), 0)
    primary_brand = F.when(F.col("brands").isNull() | (F.col("brands") == ""), F.lit("")).otherwise(
        F.coalesce(strip_ws(first_brand), F.lit(""))
    )
    first_tag = F.get(F.col("categories_tags"), 0)
    off_category = F.coalesce(F.replace(first_tag, F.lit("en:"), F.lit("")), F.lit(""))
    return products.select(
        F.col("code").alias("barcode"),
        "product_name",
        F.col("brands").alias("brands_raw"),
        primary_brand.alias("primary_brand"),
        off_category.alias("off_category"),
        "stores",
        "quantity",
        F.col("nutriscore_grade").alias("nutriscore"),
        "nova_group",
        F.col("ecoscore_grade").alias("ecoscore"),
    )


def catalogue_ingest(pages: DataFrame, country_tag: str = DEFAULT_COUNTRY_TAG) -> DataFrame:
    """Raw catalogue table: one flat row per product of the country."""
    return flatten_products(select_products(pages, country_tag))
