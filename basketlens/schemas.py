"""Declared schemas of the raw inputs, so no job depends on inference."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RECEIPT_LINES = _struct(
    ("id", S), ("user_id", S), ("receipt_id", S), ("store_name", S), ("item_name", S),
    ("item_price", D), ("quantity", I), ("unit_price", D), ("normalized_name", S),
    ("normalized_brand", S), ("is_premium", B), ("is_discount", B), ("is_deposit", B),
    ("granular_category", S), ("category", S), ("health_score", D), ("unit_of_measure", S),
    ("weight_or_volume", D), ("price_per_unit_measure", D), ("date", DATE),
    ("created_at", TS), ("updated_at", TS),
)

RECEIPTS = _struct(
    ("id", S), ("user_id", S), ("store_name", S), ("receipt_date", DATE), ("receipt_time", S),
    ("total_amount", D), ("payment_method", S), ("total_savings", D), ("store_branch", S),
    ("status", S), ("source", S), ("image_url", S), ("created_at", TS), ("updated_at", TS),
)

APP_USERS = _struct(
    ("id", S), ("firebase_uid", S), ("email", S), ("created_at", TS), ("updated_at", TS),
)

USER_PROFILES = _struct(
    ("id", S), ("user_id", S), ("first_name", S), ("last_name", S), ("gender", S),
    ("created_at", TS), ("updated_at", TS),
)

PRODUCT = _struct(
    ("code", S), ("product_name", S), ("brands", S),
    ("categories_tags", T.ArrayType(S)), ("countries_tags", T.ArrayType(S)),
    ("stores", S), ("quantity", S), ("nutriscore_grade", S), ("nova_group", I),
    ("ecoscore_grade", S), ("image_url", S),
)

PRODUCT_PAGES = _struct(
    ("page_no", L), ("fetched_at", TS), ("products", T.ArrayType(PRODUCT)),
)

MAP_ELEMENTS = _struct(
    ("element_type", S), ("element_id", L), ("lat", D), ("lon", D),
    ("center", _struct(("lat", D), ("lon", D))),
    ("tags", T.ArrayType(_struct(("key", S), ("value", S)))),
)

STORE_CHAINS = _struct(
    ("store_name", S), ("retailer_group", S), ("store_type", S), ("is_discounter", B),
)

CATEGORY_TREE = _struct(
    ("granular_category", S), ("parent_category", S), ("group_name", S),
)

HOLIDAYS = _struct(
    ("holiday_date", DATE), ("holiday_name", S), ("holiday_name_nl", S), ("holiday_name_fr", S),
)

BRAND_MASTER = _struct(
    ("master_brand", S), ("manufacturer", S), ("retailer_owner", S), ("is_private_label", B),
    ("embedding_string", S), ("aliases", T.ArrayType(S)), ("categories", T.ArrayType(S)),
)

BRAND_VECTORS = _struct(("text", S), ("embedding", T.ArrayType(T.FloatType())))

PRODUCT_CATEGORIES = _struct(
    ("normalized_name", S), ("granular_category", S), ("confirmed_by", S),
)

RAW_TABLES: dict[str, T.StructType] = {
    "receipt_lines": RECEIPT_LINES,
    "receipts": RECEIPTS,
    "app_users": APP_USERS,
    "user_profiles": USER_PROFILES,
    "product_pages": PRODUCT_PAGES,
    "map_elements": MAP_ELEMENTS,
    "store_chains": STORE_CHAINS,
    "category_tree": CATEGORY_TREE,
    "holidays": HOLIDAYS,
    "brand_master": BRAND_MASTER,
    "brand_vectors": BRAND_VECTORS,
    "product_categories": PRODUCT_CATEGORIES,
}

# Raw catalogue rows (one per Belgian product) and raw store locations.
RAW_CATALOGUE = _struct(
    ("barcode", S), ("product_name", S), ("brands_raw", S), ("primary_brand", S),
    ("off_category", S), ("stores", S), ("quantity", S), ("nutriscore", S),
    ("nova_group", I), ("ecoscore", S),
)

RAW_STORE_LOCATIONS = _struct(
    ("osm_id", L), ("osm_type", S), ("store_name", S), ("branch", S), ("brand", S),
    ("latitude", D), ("longitude", D), ("street", S), ("housenumber", S), ("postcode", S),
    ("city", S), ("province", S), ("phone", S), ("opening_hours", S),
)


def ddl(schema: T.StructType) -> str:
    """Schema as a DDL string, for readers that take one."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
