"""Approximate nearest-brand search for indexes too large to scan: an inverted file of k-means lists.

The index vectors (unit length) are clustered with MLlib k-means into about the
square root of their number of lists. A query is compared with the list centroids
only and searched in its nearest lists, where candidates are scored exactly in
cogrouped numpy blocks. Long lists, and lists that many queries probe, are cut
into blocks of bounded size, so no list is the work of one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.similarity import unit_rows, unit_vector

# Share of the lists that a query probes. Close neighbours need far fewer; the
# share also finds weak second and third neighbours, which lie in unrelated lists.
DEFAULT_PROBE_SHARE = 0.75
BLOCK_ROWS = 4096
SEED = 20240101


def build_lists(index: DataFrame, n_lists: int, seed: int = SEED):
    """Cluster unit index vectors; returns the index with a ``list_id`` and the centroid matrix."""
    unit = index.select("id", unit_vector(F.col("vec")).alias("vec"))
    features = unit.select("id", "vec", array_to_vector("vec").alias("features"))
    model = KMeans(k=n_lists, seed=seed, maxIter=30, featuresCol="features").fit(features)
    assigned = model.transform(features).select("id", "vec", F.col("prediction").alias("list_id"))
    centroids = np.vstack([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    return assigned, centroids


def _probe_lists(queries: DataFrame, centroids: np.ndarray, n_probe: int) -> DataFrame:
    """Each query with the ids of its ``n_probe`` most similar centroids."""
    cent = unit_rows(list(centroids))
    probes = min(n_probe, cent.shape[0])

    def nearest(batches):
        for pdf in batches:
            if pdf.empty:
                yield pd.DataFrame({"id": pd.Series([], dtype=object), "vec": [], "lists": []})
                continue
            sims = unit_rows(pdf["vec"]) @ cent.T
            order = np.argsort(-sims, axis=1, kind="stable")[:, :probes]
            yield pd.DataFrame({"id": pdf["id"], "vec": pdf["vec"], "lists": [row.tolist() for row in order]})

    return queries.select("id", "vec").mapInPandas(nearest, "id string, vec array<float>, lists array<int>")


def _blocks(probed: DataFrame, assigned: DataFrame, block_rows: int) -> DataFrame:
    """Per list, the number of blocks that its vectors and its queries are cut into (one row per list)."""
    vectors = assigned.groupBy("list_id").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("vector_blocks"))
    queries = probed.groupBy("list_id").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("query_blocks"))
    return vectors.join(queries, "list_id")


def _in_blocks(df: DataFrame, blocks: DataFrame, own: str, other: str) -> DataFrame:
    """Put each row into one ``own`` block of its list, once for each ``other`` block."""
    return (
        df.join(blocks, "list_id")
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col(own)))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)))
        .select("list_id", F.col("own").alias(own), F.col("other").alias(other), "id", "vec")
    )


def approx_top_k(
    queries: DataFrame,
    index: DataFrame,
    k: int = 3,
    n_lists: int | None = None,
    probe_share: float = DEFAULT_PROBE_SHARE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Approximate ``k`` most cosine-similar ``index(id, vec)`` rows per ``queries(id, vec)`` row.

    Returned similarities are exact cosines of the returned pairs. An empty
    index gives no rows.
    """
    size = index.count()
    if size == 0:
        schema = "left_id string, right_id string, similarity double, rank int"
        return queries.sparkSession.createDataFrame([], schema)
    assigned, centroids = build_lists(index, n_lists or math.ceil(math.sqrt(size)))
    probed = _probe_lists(queries, centroids, math.ceil(probe_share * len(centroids))).select(
        "id", "vec", F.explode("lists").alias("list_id")
    )
    blocks = _blocks(probed, assigned, block_rows)

    def best(qp: pd.DataFrame, ip: pd.DataFrame) -> pd.DataFrame:
        if qp.empty or ip.empty:
            return pd.DataFrame(
                {"left_id": pd.Series([], dtype=object), "right_id": pd.Series([], dtype=object),
                 "similarity": pd.Series([], dtype="float64")}
            )
        ip = ip.sort_values("id", kind="stable").reset_index(drop=True)
        sims = unit_rows(qp["vec"]) @ unit_rows(ip["vec"]).T
        kk = min(k, sims.shape[1])
        order = np.argsort(-sims, axis=1, kind="stable")[:, :kk]
        rows = np.repeat(np.arange(sims.shape[0]), kk)
        cols = order.reshape(-1)
        return pd.DataFrame(
            {"left_id": qp["id"].to_numpy()[rows], "right_id": ip["id"].to_numpy()[cols],
             "similarity": sims[rows, cols]}
        )

    block = ["list_id", "query_blocks", "vector_blocks"]
    left = _in_blocks(probed, blocks, "query_blocks", "vector_blocks").groupBy(*block)
    right = _in_blocks(assigned, blocks, "vector_blocks", "query_blocks").groupBy(*block)
    candidates = left.cogroup(right).applyInPandas(best, "left_id string, right_id string, similarity double")
    order = Window.partitionBy("left_id").orderBy(F.desc("similarity"), F.asc("right_id"))
    return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
