"""Map ingest: grocery-shop map elements to the raw store-location table.

Elements are nodes (with their own coordinates) or ways (with a centre point);
tags are key/value pairs. A location is kept when it is a supermarket or
convenience shop, is named exactly like a known chain and lies in the
country's bounding box.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounding box of Belgium used to discard shops abroad (latitude, longitude).
BELGIUM_BBOX = (49.5, 51.5, 2.5, 6.4)

# Shop tag values that mark a grocery store (substring match).
GROCERY_SHOP_VALUES = ("supermarket", "convenience")

# Output column -> map tag key.
TAG_COLUMNS = (
    ("store_name", "name"),
    ("branch", "branch"),
    ("brand", "brand"),
    ("street", "addr:street"),
    ("housenumber", "addr:housenumber"),
    ("postcode", "addr:postcode"),
    ("city", "addr:city"),
    ("province", "addr:province"),
    ("phone", "phone"),
    ("opening_hours", "opening_hours"),
)


def tag_value(tags: Column, key: str) -> Column:
    """Value of ``key`` in a list of key/value tags, the last one when the key repeats; '' when absent."""
    last = F.aggregate(
        tags,
        F.lit(None).cast("string"),
        lambda acc, t: F.when(t["key"] == F.lit(key), t["value"]).otherwise(acc),
    )
    return F.coalesce(last, F.lit(""))


def select_store_elements(
    elements: DataFrame,
    chains: DataFrame,
    bbox: tuple[float, float, float, float] = BELGIUM_BBOX,
) -> DataFrame:
    """Chain grocery elements inside ``bbox`` with their point as ``latitude``/``longitude``.

    ``chains`` is the store-chain lookup (column ``store_name``); its size is
    that of a curated list, so the semi join is planned as a broadcast.
    """
    lat_min, lat_max, lon_min, lon_max = bbox
    is_node = F.col("element_type") == "node"
    latitude = F.when(is_node, F.col("lat")).otherwise(F.col("center.lat"))
    longitude = F.when(is_node, F.col("lon")).otherwise(F.col("center.lon"))
    shop = tag_value(F.col("tags"), "shop")
    grocery = F.lit(False)
    for value in GROCERY_SHOP_VALUES:
        grocery = grocery | shop.contains(value)
    located = (
        elements.where(F.col("element_type").isin("node", "way"))
        .dropDuplicates(["element_type", "element_id"])
        .withColumn("latitude", latitude)
        .withColumn("longitude", longitude)
        .withColumn("tag_name", tag_value(F.col("tags"), "name"))
        .where(
            grocery
            & F.col("latitude").between(lat_min, lat_max)
            & F.col("longitude").between(lon_min, lon_max)
        )
    )
    names = chains.select(F.col("store_name").alias("tag_name")).distinct()
    return located.join(F.broadcast(names), "tag_name", "left_semi")


def flatten_store_elements(elements: DataFrame) -> DataFrame:
    """One 14-column raw location row per element; missing tags become ''."""
    tags = F.col("tags")
    cols = {out: tag_value(tags, key) for out, key in TAG_COLUMNS}
    return elements.select(
        F.col("element_id").alias("osm_id"),
        F.col("element_type").alias("osm_type"),
        cols["store_name"].alias("store_name"),
        cols["branch"].alias("branch"),
        cols["brand"].alias("brand"),
        F.col("latitude"),
        F.col("longitude"),
        cols["street"].alias("street"),
        cols["housenumber"].alias("housenumber"),
        cols["postcode"].alias("postcode"),
        cols["city"].alias("city"),
        cols["province"].alias("province"),
        cols["phone"].alias("phone"),
        cols["opening_hours"].alias("opening_hours"),
    )


def store_map_ingest(elements: DataFrame, chains: DataFrame) -> DataFrame:
    """Raw store-location table from map elements."""
    return flatten_store_elements(select_store_elements(elements, chains))
