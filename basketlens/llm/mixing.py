"""Mixing sources to target weights over a tree of domains, languages and sources.

A token budget is handed down the tree in proportion to the weights. What a node
cannot use, because its documents run out even when repeated for the allowed
number of epochs, goes to its siblings first, and only what all of them cannot
use goes back to their parent's siblings.

A leaf's tokens are then taken from seeded epochs: each epoch reads the leaf's
documents once in random order. All epochs but the last are complete, so only the
last one's order matters, and a document's number of copies is the number of complete epochs, plus one if
it lies in the last epoch's prefix.

Finding a prefix needs running token totals over a leaf, which may hold much of
the corpus. Totals are kept per slice of the random order; only the slice in
which the budget ends is ordered document by document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import checkpoint_root

SLICES = 4_096
MOST_LEAVES = 100_000
SEED = 42

Path = tuple


def share_budget(budget: float, weights: Mapping, limits: Mapping) -> dict:
    """Split a budget over siblings by weight; what one cannot take goes to the others."""
    shares = dict.fromkeys(limits, 0.0)
    open_ones = {k for k in limits if limits[k] > 0 and weights[k] > 0}
    while open_ones and budget > 1e-9:
        total = sum(weights[k] for k in open_ones)
        full = {k for k in open_ones if budget * weights[k] / total >= limits[k] - shares[k]}
        if not full:
            for k in open_ones:
                shares[k] += budget * weights[k] / total
            break
        for k in full:
            budget -= limits[k] - shares[k]
            shares[k] = limits[k]
        open_ones -= full
    return shares


def wanted(leaf: Path, weights: Mapping[Path, float]) -> bool:
    """False if a weight on the way to the leaf is 0."""
    return all(weights.get(leaf[:d], 1.0) > 0 for d in range(1, len(leaf) + 1))


def leaf_budgets(supply: Mapping[Path, int], weights: Mapping[Path, float], budget: float, epochs: int) -> dict:
    """Token budget per leaf. ``weights`` are relative among siblings; a node without one weighs 1."""
    limits: dict[Path, float] = {}
    for leaf, tokens in supply.items():
        for depth in range(len(leaf) + 1):
            usable = all(weights.get(leaf[:d], 1.0) > 0 for d in range(depth + 1, len(leaf) + 1))
            limits[leaf[:depth]] = limits.get(leaf[:depth], 0) + tokens * epochs * usable
    children: dict[Path, list[Path]] = {}
    for node in limits:
        if node:
            children.setdefault(node[:-1], []).append(node)
    budgets = {(): min(budget, limits.get((), 0))}
    for node in sorted(limits, key=len):
        own = sorted(children.get(node, []), key=repr)
        budgets |= share_budget(budgets[node], {k: weights.get(k, 1.0) for k in own}, {k: limits[k] for k in own})
    # Rounded, so that a budget of exactly one epoch does not take or miss a document by a rounding error.
    return {leaf: round(budgets[leaf], 3) for leaf in supply}


def word_count(text: Column) -> Column:
    """White-space separated words of a text; 0 for null."""
    trimmed = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))
    return F.when(trimmed == "", 0).otherwise(F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "))) + 1)


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column] | Sequence[str],
    weights: Mapping[Path, float],
    budget_share: float = 1.0,
    epochs: int = 1,
    seed: int = SEED,
    tokens: Column | None = None,
) -> DataFrame:
    """``docs`` with the columns ``mix_leaf`` (its place in the tree), ``mix_tokens`` and ``mix_copies``.

    ``levels`` gives the tree's levels from the top: column names, or expressions
    by name. ``weights`` maps a path from the top, such as ``("web", "en")``, to
    its weight among its siblings; 0 leaves it out. The budget is ``budget_share``
    times all tokens; tokens are words unless an expression is given. A document
    belongs to a prefix if fewer tokens than the budget lie before it.

    Every row of ``docs`` is returned, with 0 copies if it is not taken. Null
    levels form leaves of their own; repeated rows count each for themselves; an
    empty table gives no rows. Columns of ``docs`` with the three names above are
    replaced. The tree may have up to 100,000 leaves.
    """
    checkpoint_root(docs.sparkSession)
    columns = list(levels.values()) if isinstance(levels, Mapping) else [F.col(c) for c in levels]
    size = word_count(F.col("text")) if tokens is None else tokens
    leaf = F.array(*(c.cast("string") for c in columns))
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    # Input columns are numbered on the way, so that none clashes with those added here.
    kept = {f"_{n}": c for n, c in enumerate(docs.columns) if c not in ("mix_leaf", "mix_tokens", "mix_copies")}
    sized = docs.select(
        *(F.col(f"`{c}`").alias(n) for n, c in kept.items()),
        leaf.alias("mix_leaf"), size.cast("long").alias("mix_tokens"), place.alias("_place"),
        F.shiftrightunsigned(place, 52).cast("int").alias("_slice"),
    )

    slices = sized.groupBy("mix_leaf", "_slice").agg(F.sum("mix_tokens").alias("_n")).checkpoint()
    found = slices.groupBy("mix_leaf").agg(F.sum("_n").alias("_n")).limit(MOST_LEAVES + 1).collect()
    if len(found) > MOST_LEAVES:
        raise ValueError(f"the tree has more than {MOST_LEAVES} leaves")
    supply = {tuple(r["mix_leaf"]): r["_n"] or 0 for r in found}
    budgets = leaf_budgets(supply, weights, budget_share * sum(supply.values()), epochs)
    plan = []
    for path, n in supply.items():
        # Documents without tokens cost nothing, so a leaf that holds no others is taken whole.
        complete = min(int(budgets[path] // n), epochs) if n else int(wanted(path, weights))
        plan.append((list(path), complete, float(budgets[path] - complete * n)))
    schema = "_leaf array<string>, _complete int, _rest double"
    leaves = F.broadcast(docs.sparkSession.createDataFrame(plan, schema))

    at_leaf = F.col("mix_leaf") == F.col("_leaf")
    upto = F.sum("_n").over(Window.partitionBy("_leaf").orderBy("_slice"))
    last = (
        slices.join(leaves, at_leaf).withColumn("_before", upto - F.col("_n"))
        .where(F.col("_before") < F.col("_rest"))
        .groupBy(F.col("_leaf").alias("_last_leaf"))
        .agg(F.max_by(F.struct("_slice", "_before"), "_slice").alias("_last"))
    )
    known = leaves.join(last, F.col("_leaf") == F.col("_last_leaf"), "left")
    cut = sized.join(F.broadcast(known), at_leaf)
    at = F.coalesce(F.col("_last._slice"), F.lit(-1))
    in_order = Window.partitionBy("_leaf").orderBy(F.shiftrightunsigned("_place", 1), "_place")
    before = F.sum("mix_tokens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("mix_tokens")
    inside = cut.where(F.col("_slice") == at).withColumn(
        "_taken", (before + F.col("_last._before") < F.col("_rest")).cast("int")
    )
    outside = cut.where(F.col("_slice") != at).withColumn("_taken", (F.col("_slice") < at).cast("int"))
    return outside.unionByName(inside).select(
        *(F.col(n).alias(c) for n, c in kept.items()), "mix_leaf", "mix_tokens",
        (F.col("_complete") + F.col("_taken")).alias("mix_copies"),
    )


def mixed_documents(docs: DataFrame, *args, **options) -> DataFrame:
    """The documents taken by :func:`mix`, with their own columns, once per copy."""
    taken = mix(docs, *args, **options).where(F.col("mix_copies") > 0)
    return taken.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(*docs.columns)
