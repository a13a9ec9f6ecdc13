"""Exact blocked vector similarity between two sets of vectors.

Both sides are cut into tiles; every (left tile, right tile) pair meets in one
cogrouped task that multiplies the two unit-vector blocks with numpy and emits
only what the caller asks for (its best ``k`` per left row, or the pairs over
a threshold). Work per task is bounded by the tile size, nothing passes
through the driver, and no pair table is ever materialised.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.similarity import unit_rows

DEFAULT_TILE_ROWS = 4096


def _empty(first: str, second: str) -> pd.DataFrame:
    return pd.DataFrame(
        {
            first: pd.Series([], dtype=object),
            second: pd.Series([], dtype=object),
            "similarity": pd.Series([], dtype="float64"),
        }
    )


def _tiles(n: int, tile_rows: int) -> int:
    return max(1, math.ceil(n / tile_rows))


def _tiled(
    df: DataFrame, id_col: str, vec_col: str, own: int, other: int, own_name: str, other_name: str
) -> DataFrame:
    """Assign each row its own tile and replicate it once per tile of the other side."""
    return df.select(
        F.col(id_col).alias("id"),
        F.col(vec_col).alias("vec"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(own)).alias(own_name),
        F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(other_name),
    )


def _blocks(left: DataFrame, right: DataFrame, tile_rows: int):
    nl, nr = left.count(), right.count()
    tl, tr = _tiles(nl, tile_rows), _tiles(nr, tile_rows)
    lt = _tiled(left, "id", "vec", tl, tr, "lt", "rt")
    # Fresh column names on the right keep a self-join unambiguous.
    renamed = right.select(F.col("id").alias("rid"), F.col("vec").alias("rvec"))
    rt = _tiled(renamed, "rid", "rvec", tr, tl, "rt", "lt")
    return lt, rt


def top_k_similar(left: DataFrame, right: DataFrame, k: int, tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """For each ``left(id, vec)`` row its ``k`` most cosine-similar ``right(id, vec)`` rows.

    Returns ``(left_id, right_id, similarity, rank)``; ties go to the lower right id.
    """
    lt, rt = _blocks(left, right, tile_rows)

    def best(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        if lp.empty or rp.empty:
            return _empty("left_id", "right_id")
        rp = rp.sort_values("id", kind="stable").reset_index(drop=True)
        sims = unit_rows(lp["vec"]) @ unit_rows(rp["vec"]).T
        kk = min(k, sims.shape[1])
        # Stable sort of the negated scores keeps the lower id (earlier column) first on ties.
        order = np.argsort(-sims, axis=1, kind="stable")[:, :kk]
        rows = np.repeat(np.arange(sims.shape[0]), kk)
        cols = order.reshape(-1)
        return pd.DataFrame(
            {
                "left_id": lp["id"].to_numpy()[rows],
                "right_id": rp["id"].to_numpy()[cols],
                "similarity": sims[rows, cols],
            }
        )

    candidates = lt.groupBy("lt", "rt").cogroup(rt.groupBy("lt", "rt")).applyInPandas(
        best, "left_id string, right_id string, similarity double"
    )
    order = Window.partitionBy("left_id").orderBy(F.desc("similarity"), F.asc("right_id"))
    return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def similar_pairs(vectors: DataFrame, threshold: float, tile_rows: int = DEFAULT_TILE_ROWS) -> DataFrame:
    """Pairs ``(src, dst)`` of ``vectors(id, vec)`` with ``src < dst`` and cosine >= ``threshold``.

    Each pair of tiles is multiplied once.
    """
    lt, rt = (side.where("lt <= rt") for side in _blocks(vectors, vectors, tile_rows))

    def linked(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        if lp.empty or rp.empty:
            return _empty("src", "dst")
        sims = unit_rows(lp["vec"]) @ unit_rows(rp["vec"]).T
        li, ri = np.nonzero(sims >= threshold)
        a, b = lp["id"].to_numpy()[li], rp["id"].to_numpy()[ri]
        # Within one tile a pair is found from both sides.
        keep = a < b if lp["lt"].iloc[0] == lp["rt"].iloc[0] else a != b
        a, b = a[keep], b[keep]
        return pd.DataFrame({"src": np.where(a < b, a, b), "dst": np.where(a < b, b, a), "similarity": sims[li, ri][keep]})

    return lt.groupBy("lt", "rt").cogroup(rt.groupBy("lt", "rt")).applyInPandas(
        linked, "src string, dst string, similarity double"
    )
