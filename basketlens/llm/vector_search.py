"""Nearest neighbours of a set of query vectors by blocked int8 products with error bounds.

Vectors are scaled to unit length and rounded to int8. The product of two blocks
of codes gives all their cosines at once, each off by no more than a bound that
follows from the rounding errors. Pairs whose cosine may still be among the best
are computed again from the original vectors in double precision. Every task
keeps one heap per query while blocks pass, and the heaps are merged at the end,
so the result is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEIGHBOURS = 5
QUERIES_PER_BLOCK = 1_024
CANDIDATES_AT_ONCE = 4_096
PAIRS_AT_ONCE = 100_000
#: Candidates that one task compares with a block of queries, about.
CANDIDATES_PER_TASK = 8_192
FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of the unit vectors (held as float32, in which their products are exact), scales and error norms."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale).astype(np.int8)
    error = np.linalg.norm(unit - codes * scale, axis=1)
    return codes.astype(np.float32), scale[:, 0], error


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row cosine in double precision."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


class QueryBlock:
    """A block of queries with the best candidates found so far for each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.codes, self.scale, self.error = quantise(vectors)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Offer a block of candidates to every query."""
        codes, scale, error = quantise(vectors)
        rough = (self.codes @ codes.T) * self.scale[:, None] * scale
        slack = self.error[:, None] + (1 + self.error[:, None]) * error + 1e-6
        rough[self.ids[:, None] == ids] = -np.inf
        floor = self.least.copy()
        if len(ids) > self.k:
            sure = np.partition(rough - slack, len(ids) - self.k, axis=1)[:, len(ids) - self.k]
            floor = np.maximum(floor, sure)
        query, candidate = np.nonzero((rough + slack >= floor[:, None]) & (rough > -np.inf))
        for at in range(0, len(query), PAIRS_AT_ONCE):
            q, c = query[at:at + PAIRS_AT_ONCE], candidate[at:at + PAIRS_AT_ONCE]
            self._offer(q, ids[c], cosines(self.vectors[q], vectors[c]))

    def _offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        order = np.lexsort((ids, -scores, queries))
        queries, ids, scores = queries[order], ids[order], scores[order]
        first = np.searchsorted(queries, queries)
        best = np.arange(len(queries)) - first < self.k
        for q, i, s in zip(queries[best].tolist(), ids[best].tolist(), scores[best].tolist()):
            heap = self.heaps[q]
            if len(heap) < self.k:
                heapq.heappush(heap, (s, -i))
            else:
                heapq.heappushpop(heap, (s, -i))
            if len(heap) == self.k:
                self.least[q] = heap[0][0]

    def found(self) -> pa.RecordBatch:
        return _heap_rows([(q, -i, s) for q, heap in zip(self.ids.tolist(), self.heaps) for s, i in heap])


def _heap_rows(rows: list[tuple[int, int, float]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    types = (pa.int64(), pa.int64(), pa.float64())
    names = ["query_id", "vec_id", "score"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``vectors(vec_id, embedding)`` to each query's ``k`` nearest others: ``(query_id, rank, vec_id, score)``.

    Nearest means the largest cosine; ties go to the smaller ``vec_id``. Vectors
    without an id or a direction take no part, and vectors of different length are
    never compared. Rows that repeat an id count once, with the vector that sorts
    first. A query with fewer than ``k`` candidates gets all of them; an empty
    table gives no rows. Other columns are ignored.
    """
    valid = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    single = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.col("embedding").cast("array<double>")).alias("embedding")
    )
    sized = single.select("vec_id", "embedding", F.size("embedding").alias("size"))
    tally = sized.groupBy("size").agg(F.count("*").alias("n"), F.count_if(is_query).alias("asked")).collect()
    layout = [
        (r["size"], -(-r["asked"] // QUERIES_PER_BLOCK), -(-r["n"] // CANDIDATES_PER_TASK)) for r in tally if r["asked"]
    ]
    sizes = F.broadcast(vectors.sparkSession.createDataFrame(layout, "size int, blocks int, parts int"))

    def part_of(seed: int, parts: str) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.col(parts)).cast("int")

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    laid_out = sized.join(sizes, "size")
    asked = laid_out.where(is_query).withColumn("block", part_of(0, "blocks")).withColumn("part", every("parts"))
    offered = laid_out.withColumn("part", part_of(1, "parts")).withColumn("block", every("blocks"))

    def tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows:
            return pa.Table.from_batches([_heap_rows([])])
        search = QueryBlock(queries["vec_id"].to_numpy(), _matrix(queries["embedding"].combine_chunks()), k)
        for batch in candidates.to_batches(max_chunksize=CANDIDATES_AT_ONCE):
            search.search(batch["vec_id"].to_numpy(), _matrix(batch["embedding"]))
        return pa.Table.from_batches([search.found()])

    keys = ["size", "block", "part"]
    offered = offered.toDF(*offered.columns)
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(tile, FOUND)

    def merge(heaps: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for query, own in heaps.groupby("query_id"):
            best = heapq.nsmallest(k, zip(-own["score"], own["vec_id"]))
            rows += [(query, rank, vec, -score) for rank, (score, vec) in enumerate(best, start=1)]
        return pd.DataFrame(rows, columns=["query_id", "rank", "vec_id", "score"])

    by_block = F.pmod(F.xxhash64("query_id"), F.lit(sum(b for _, b, _ in layout) * 4 + 1))
    return found.groupBy(by_block.alias("block")).applyInPandas(merge, "query_id long, rank int, vec_id long, score double")
