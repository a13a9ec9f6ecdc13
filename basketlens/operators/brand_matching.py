"""Brand master data: the vector index, nearest-brand search, matching and resolution.

Vectors come from an encoder (here the ``brand_vectors`` table, keyed by
text). Every brand on the worklist is compared exactly with every index
brand in tiled numpy blocks; only each brand's best candidates leave a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.similarity import unit_vector
from basketlens.operators.ann import approx_top_k
from basketlens.operators.dimensions import first_master_rows
from basketlens.operators.graph import connected_components
from basketlens.operators.vectors import similar_pairs, top_k_similar

DEFAULT_MATCH_THRESHOLD = 0.95
DEFAULT_TOP_K = 3

MATCH_COLUMNS = (
    "input_brand", "matched_brand", "similarity", "is_confident", "is_private_label",
    "retailer_owner", "manufacturer",
)


def brand_index_build(brand_master: DataFrame, brand_vectors: DataFrame) -> DataFrame:
    """One unit vector per curated brand with a vector, carrying its flag, owner and manufacturer."""
    brands = first_master_rows(brand_master)
    vectors = brand_vectors.select(F.col("text").alias("master_brand"), "embedding")
    return brands.join(vectors, "master_brand", "inner").select(
        F.col("master_brand").alias("brand_name"),
        unit_vector(F.col("embedding")).alias("embedding"),
        "is_private_label",
        F.coalesce("retailer_owner", F.lit("")).alias("retailer_owner"),
        F.coalesce("manufacturer", F.lit("")).alias("manufacturer"),
    )


def query_vectors(brands: DataFrame, brand_vectors: DataFrame) -> DataFrame:
    """Worklist brands with the vector of exactly their text; brands without one drop out."""
    vectors = brand_vectors.select(F.col("text").alias("brand_name"), F.col("embedding").alias("vec"))
    return brands.select("brand_name").join(vectors, "brand_name", "inner")


def index_source_vectors(index: DataFrame, brand_vectors: DataFrame) -> DataFrame:
    """Index brands with the encoder's own vectors, so cosines are computed from the source values
    in double precision rather than from the stored single-precision unit vectors."""
    source = brand_vectors.select(F.col("text").alias("brand_name"), "embedding")
    return index.select("brand_name").join(source, "brand_name", "inner")


def brand_top_k(queries: DataFrame, index: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Each query brand's ``k`` most cosine-similar index brands, ranked from 1 (ties to the lower name)."""
    left = queries.select(F.col("brand_name").alias("id"), "vec")
    right = index.select(F.col("brand_name").alias("id"), F.col("embedding").alias("vec"))
    best = top_k_similar(left, right, k)
    return best.select(
        F.col("left_id").alias("input_brand"),
        F.col("rank").cast("int").alias("rank"),
        F.col("right_id").alias("matched_brand"),
        "similarity",
    )


def approx_brand_top_k(queries: DataFrame, index: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Nearest index brands per query by an inverted-file search over k-means lists."""
    left = queries.select(F.col("brand_name").alias("id"), "vec")
    right = index.select(F.col("brand_name").alias("id"), F.col("embedding").alias("vec"))
    found = approx_top_k(left, right, k)
    return found.select(
        F.col("left_id").alias("input_brand"), F.col("right_id").alias("matched_brand"), "similarity"
    )


def match_brands(
    brands: DataFrame, top_k: DataFrame, index: DataFrame, threshold: float = DEFAULT_MATCH_THRESHOLD
) -> DataFrame:
    """Each worklist brand with its nearest index brand, rounded similarity and confidence.

    Confidence tests the unrounded cosine. Brands without a neighbour get
    '', 0.0, false, false, '', ''.
    """
    best = top_k.where(F.col("rank") == 1).select(
        F.col("input_brand").alias("brand_name"), "matched_brand", F.col("similarity").alias("cosine")
    )
    meta = index.select(
        F.col("brand_name").alias("matched_brand"), "is_private_label", "retailer_owner", "manufacturer"
    )
    matched = brands.select("brand_name").join(best, "brand_name", "left").join(meta, "matched_brand", "left")
    found = F.col("cosine").isNotNull()
    return matched.select(
        F.col("brand_name").alias("input_brand"),
        F.when(found, F.col("matched_brand")).otherwise(F.lit("")).alias("matched_brand"),
        F.when(found, F.round("cosine", 4)).otherwise(F.lit(0.0)).alias("similarity"),
        F.coalesce(F.col("cosine") >= F.lit(threshold), F.lit(False)).alias("is_confident"),
        F.when(found, F.coalesce("is_private_label", F.lit(False))).otherwise(F.lit(False)).alias("is_private_label"),
        F.when(found, F.col("retailer_owner")).otherwise(F.lit("")).alias("retailer_owner"),
        F.when(found, F.col("manufacturer")).otherwise(F.lit("")).alias("manufacturer"),
    )


def brand_review_queue(matches: DataFrame) -> DataFrame:
    """Matches below the confidence threshold, for human review."""
    return matches.where(~F.col("is_confident"))


def resolve_brands(staged_lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Staged lines with their brand replaced by the confident match of exactly that text."""
    confident = matches.where(F.col("is_confident")).select(
        F.col("input_brand").alias("normalized_brand"), F.col("matched_brand").alias("canonical")
    )
    joined = staged_lines.join(confident, "normalized_brand", "left")
    return joined.select(
        "transaction_id",
        F.col("normalized_brand").alias("original_brand"),
        F.coalesce("canonical", "normalized_brand").alias("resolved_brand"),
        F.col("canonical").isNotNull().alias("is_resolved"),
    )


def resolved_staged_lines(staged_lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Staged lines whose normalized_brand carries the canonical brand where a confident match exists."""
    confident = matches.where(F.col("is_confident")).select(
        F.col("input_brand").alias("normalized_brand"), F.col("matched_brand").alias("canonical")
    )
    columns = staged_lines.columns
    joined = staged_lines.join(confident, "normalized_brand", "left")
    return joined.select(
        *[
            F.coalesce("canonical", "normalized_brand").alias("normalized_brand") if c == "normalized_brand" else F.col(c)
            for c in columns
        ]
    )


def brand_variant_clusters(
    line_brands: DataFrame,
    brand_vectors: DataFrame,
    brand_master: DataFrame,
    threshold: float = DEFAULT_MATCH_THRESHOLD,
) -> DataFrame:
    """Spelling families: brand texts linked (transitively) by cosine >= ``threshold``.

    The cluster key is the smallest curated name in the family, else its smallest text.
    """
    texts = query_vectors(line_brands, brand_vectors).select(F.col("brand_name").alias("id"), "vec")
    links = similar_pairs(texts, threshold).select("src", "dst")
    components = connected_components(texts.select("id"), links)
    curated = brand_master.select(F.col("master_brand").alias("id")).distinct().withColumn("curated", F.lit(True))
    members = components.join(curated, "id", "left")
    keys = members.groupBy("component").agg(
        F.min(F.when(F.col("curated"), F.col("id"))).alias("curated_key"),
        F.min("id").alias("smallest"),
        F.count(F.lit(1)).alias("cluster_size"),
    )
    return components.join(keys, "component").select(
        F.col("id").alias("brand_text"),
        F.coalesce("curated_key", "smallest").alias("cluster_key"),
        "cluster_size",
    )
