"""Connected components of a link graph by contraction.

In every round each vertex moves to the neighbour that comes first in that
round's random order, if that one comes before itself. Links are renamed to
follow, and links within one place disappear. A dense cluster shrinks to one
place in a round or two and a long chain by a fixed share per round, so the
number of rounds grows with the logarithm of the longest chain. Grouped minimums
combine map-side, so a vertex with very many links is no hot spot. What is left
after each round is checkpointed to the cluster's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.session import checkpoint_root


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices(id)`` and undirected ``edges(src, dst)`` to ``(id, component)``.

    The component is the smallest id of the vertex's component.
    """
    checkpoint_root(vertices.sparkSession)
    links = _distinct_links(edges.select("src", "dst")).checkpoint()
    places = vertices.select("id").distinct().withColumn("place", F.col("id"))
    turn = 0
    while not links.isEmpty():
        turn += 1
        ends = F.inline(F.array(
            F.struct(F.col("src").alias("old"), F.col("dst").alias("near")),
            F.struct(F.col("dst").alias("old"), F.col("src").alias("near")),
        ))
        first = F.min(F.struct(F.xxhash64("near", F.lit(turn)).alias("order"), "near"))
        own = F.struct(F.xxhash64("old", F.lit(turn)).alias("order"), F.col("old").alias("near"))
        moves = (
            links.select(ends).groupBy("old").agg(first.alias("first"))
            .select("old", F.least("first", own)["near"].alias("new")).where(F.col("old") != F.col("new")).checkpoint()
        )
        links = _distinct_links(_move(_move(links, moves, "src"), moves, "dst")).checkpoint()
        places = _move(places, moves, "place")
    smallest = places.groupBy("place").agg(F.min("id").alias("component"))
    return places.join(smallest, "place").select("id", "component")


def _distinct_links(links: DataFrame) -> DataFrame:
    """Each link once, smaller end first, without links from a vertex to itself."""
    ordered = links.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return ordered.where(F.col("src") != F.col("dst")).distinct()


def _move(df: DataFrame, moves: DataFrame, column: str) -> DataFrame:
    """Replace the values of ``column`` that have moved."""
    step = moves.select(F.col("old").alias(column), "new")
    return df.join(step, column, "left").withColumn(column, F.coalesce("new", column)).drop("new")
