"""Hard negatives for contrastive training, by exact scores from tables of subset sums.

Components are rounded down to whole numbers, which makes every inner product an
exact integer. A vector is kept as bit planes: one bit of each component, eight
components to a byte. For each group of eight dimensions a table holds the sums
that every subset of an anchor's components can have; a byte of a candidate's
plane is an index into it. Adding the groups and shifting by one bit from plane to
plane gives the full score without a multiplication.

Scores of rows that share an anchor's label are searched first, for its positives.
The positives' scores then bound what counts as a hard negative among all other
rows. Both searches compare blocks of anchors with parts of the candidates, so no
label, however common, has to fit into one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import checkpoint_root

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: A hard negative reaches at least this percentage of the positive's score, and at most all of it.
LEAST_PERCENT = 80
ANCHORS_PER_BLOCK = 4_096
ANCHORS_AT_ONCE = 128
CANDIDATES_PER_TASK = 8_192
#: Scores are packed with a place among the candidates of a task, so they must leave room for it.
LARGEST_SCORE = (1 << 62) // (4 * CANDIDATES_PER_TASK)
LEAST = np.iinfo(np.int64).min


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Whole numbers of n vectors as bytes of shape (n, planes, groups of eight dimensions), lowest bit first."""
    return np.stack([np.packbits((values >> b & 1).astype(np.uint8), axis=1) for b in range(planes)], axis=1)


def whole_numbers(planes: np.ndarray) -> np.ndarray:
    """The inverse of :func:`bit_planes`, with dimensions filled up to full groups by zeros."""
    bits = np.unpackbits(planes, axis=2).astype(np.int64)
    weights = 1 << np.arange(planes.shape[1], dtype=np.int64)
    weights[-1] *= -1
    return np.einsum("npd,p->nd", bits, weights)


class SubsetSums:
    """Tables of the sums of all subsets of eight components, for a few anchors side by side."""

    def __init__(self, anchors: np.ndarray):
        groups = anchors.T.reshape(-1, 8, len(anchors))
        largest = int(np.abs(anchors).sum(axis=1).max())
        self.tables = np.zeros((len(groups), 256, len(anchors)), dtype=np.min_scalar_type(-largest - 1))
        for bit in range(8):
            known = self.tables[:, : 1 << bit]
            self.tables[:, 1 << bit : 2 << bit] = known + groups[:, None, 7 - bit].astype(self.tables.dtype)

    def scores(self, planes: np.ndarray) -> np.ndarray:
        """Inner products of all anchors (rows) with all candidates (columns)."""
        total = np.zeros((len(planes), self.tables.shape[2]), dtype=np.int64)
        for number, plane in reversed(list(enumerate(planes.transpose(1, 2, 0)))):
            added = self.tables[0].take(plane[0], axis=0)
            for table, places in zip(self.tables[1:], plane[1:]):
                added += table.take(places, axis=0)
            total <<= 1
            total += -added.astype(np.int64) if number == planes.shape[1] - 1 else added
        return np.ascontiguousarray(total.T)


def best_columns(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` largest allowed scores; ties go to the first column."""
    n = scores.shape[1]
    ranked = np.where(allowed, scores * n + np.arange(n - 1, -1, -1), LEAST)
    if n > k:
        ranked = np.partition(ranked, n - k, axis=1)[:, n - k:]
    rows, places = np.nonzero(ranked > LEAST)
    return rows, n - 1 - ranked[rows, places] % n


def _planes(table: pa.Table, planes: int) -> np.ndarray:
    joined = b"".join(table["planes"].to_pylist())
    return np.frombuffer(joined, dtype=np.uint8).reshape(table.num_rows, planes, -1)


def _blocks(anchors: pa.Table, candidates: pa.Table, planes: int):
    """A few anchors at a time with their scores against all candidates."""
    offered = _planes(candidates, planes)
    for at in range(0, anchors.num_rows, ANCHORS_AT_ONCE):
        some = anchors.slice(at, ANCHORS_AT_ONCE)
        yield some, SubsetSums(whole_numbers(_planes(some, planes))).scores(offered)


def _table(columns: list[list[np.ndarray]], names: list[str]) -> pa.Table:
    joined = [np.concatenate(c) if c else np.empty(0, dtype=np.int64) for c in columns]
    return pa.table([pa.array(c, pa.int64()) for c in joined], names=names)


def _search_positives(planes: int, k: int):
    names = ["anchor_id", "positive_id", "positive_score"]

    def tile(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        ids = candidates["vec_id"].to_numpy()
        found: list[list[np.ndarray]] = [[] for _ in names]
        for some, scores in _blocks(anchors, candidates, planes):
            own = some["vec_id"].to_numpy()
            row, column = best_columns(scores, own[:, None] != ids, k)
            for values, kept in zip((own[row], ids[column], scores[row, column]), found):
                kept.append(values)
        return _table(found, names)

    return tile


def _search_negatives(planes: int, k: int, least_percent: int):
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def tile(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        ids, labels = (candidates[c].to_numpy() for c in ("vec_id", "label"))
        found: list[list[np.ndarray]] = [[] for _ in names]
        for some, scores in _blocks(anchors, candidates, planes):
            other = some["label"].to_numpy()[:, None] != labels
            positives = some["positives"].to_pylist()
            for place in range(max(map(len, positives))):
                has = np.array([len(p) > place for p in positives])
                positive, bound = np.array(
                    [(p[place]["id"], p[place]["score"]) if len(p) > place else (0, 0) for p in positives], dtype=np.int64
                ).T
                ceiling = bound[:, None]
                hard = other & has[:, None] & (scores <= ceiling) & (100 * scores >= least_percent * ceiling)
                row, column = best_columns(scores, hard, k)
                own = some["vec_id"].to_numpy()[row]
                for values, kept in zip((own, positive[row], bound[row], ids[column], scores[row, column]), found):
                    kept.append(values)
        return _table(found, names)

    return tile


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _as_planes(vectors: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """Usable rows as ``(vec_id, label, size, planes)``, stored, and the number of planes."""
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("embedding")))
    single = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("embedding").cast("array<double>").alias("embedding"), "label")).alias("row")
    ).select("vec_id", F.xxhash64("row.label").alias("label"), "row.embedding")
    absolute = F.transform("embedding", lambda x: F.abs(x))
    largest, size = usable.select(F.col("embedding").cast("array<double>")).agg(
        F.max(F.array_max(absolute)), F.max(F.size("embedding"))
    ).first()
    bound = int((largest or 0) * scale) + 1
    if bound * bound * (size or 0) > LARGEST_SCORE:
        raise ValueError(f"components of up to {largest} give scores beyond {LARGEST_SCORE}")
    planes = bound.bit_length() + 1

    @F.pandas_udf("binary")
    def packed(batch: pd.Series) -> pd.Series:
        parts = []
        for _, same in batch.groupby(batch.map(len)):
            values = np.floor(np.stack(same.to_list()) * scale).astype(np.int64)
            parts.append(pd.Series([p.tobytes() for p in bit_planes(values, planes)], index=same.index))
        return pd.concat(parts).reindex(batch.index) if parts else batch

    return single.select("vec_id", "label", F.size("embedding").alias("size"), packed("embedding").alias("planes")), planes


def _compare(anchors: DataFrame, candidates: DataFrame, same: list[str], tile, schema: str) -> DataFrame:
    """Run ``tile`` on every block of anchors and every part of the candidates that are equal in ``same``."""
    asked = anchors.groupBy(*same).agg(F.ceil(F.count("*") / ANCHORS_PER_BLOCK).cast("int").alias("blocks"))
    offered = candidates.groupBy(*same).agg(F.ceil(F.count("*") / CANDIDATES_PER_TASK).cast("int").alias("parts"))
    layout = asked.join(offered, same)

    def part_of(number: str) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(number)), F.col(number)).cast("int")

    def every(number: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    left = anchors.join(layout, same).withColumn("block", part_of("blocks")).withColumn("part", every("parts"))
    right = candidates.join(layout, same).withColumn("part", part_of("parts")).withColumn("block", every("blocks"))
    keys = [*same, "block", "part"]
    right = right.toDF(*right.columns)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(tile, schema)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """``vectors(vec_id, embedding, label)`` to the hardest negatives of each anchor and positive.

    A component x counts as floor(``scale`` · x), and a row's score is its inner
    product with the anchor. An anchor's positives are the ``positives`` rows of its
    label with the highest scores; for each of them, the ``negatives`` highest
    rows of other labels are returned whose score is between ``least_percent`` per
    cent of the positive's and all of it. Ties go to the smaller ``vec_id``; where
    there are fewer rows, all are returned.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``. ``is_anchor`` may use ``vec_id`` only.

    Rows without an id or a label, and vectors that are null, empty or hold null or
    non-finite components take no part. Vectors of different length are never
    compared. Rows that repeat an id count once, with the vector and label that
    sort first. Anchors without positives, and positives of negative score, give no
    rows, and so does an empty table. Other columns are ignored. Components so
    large that scores would not fit into 64 bits raise an error.
    """
    checkpoint_root(vectors.sparkSession)
    rows, planes = _as_planes(vectors, scale)
    rows = rows.checkpoint()
    anchors = rows.where(is_anchor)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    schema = "anchor_id long, positive_id long, positive_score long"
    own = _compare(anchors, rows, ["size", "label"], _search_positives(planes, positives), schema)
    nearest = own.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    listed = nearest.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    known = anchors.join(listed, "vec_id").checkpoint()

    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    schema += ", negative_id long, negative_score long"
    others = _compare(known, rows, ["size"], _search_negatives(planes, negatives, least_percent), schema)
    return others.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
