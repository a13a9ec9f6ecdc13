"""Similarity scores: Ratcliff-Obershelp text ratio and vector cosine, as vectorised UDFs.

Both run over Arrow batches of distinct inputs; the per-row work is one call
to the standard library's sequence matcher or one numpy dot product.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_ratio(a: str, b: str) -> float:
    """``2M / (len a + len b)`` with M the Ratcliff-Obershelp matched characters (no junk heuristic)."""
    if not a and not b:
        return 1.0
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


@F.pandas_udf(T.DoubleType())
def _text_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([text_ratio(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")


text_ratio_udf = _text_ratio.asNondeterministic()


def text_ratio_at_least(a: str, b: str, threshold: float) -> float | None:
    """The ratio when it reaches ``threshold``, else None.

    The matcher's cheap upper bounds (length only, then character counts) rule
    most pairs out before the full longest-block search runs.
    """
    if not a and not b:
        return 1.0 if threshold <= 1.0 else None
    sm = SequenceMatcher(None, a, b, autojunk=False)
    if sm.real_quick_ratio() < threshold or sm.quick_ratio() < threshold:
        return None
    r = sm.ratio()
    return r if r >= threshold else None


@F.pandas_udf(T.DoubleType())
def _text_ratio_at_least(a: pd.Series, b: pd.Series, threshold: pd.Series) -> pd.Series:
    return pd.Series(
        [text_ratio_at_least(x, y, t) for x, y, t in zip(a, b, threshold, strict=True)], dtype="float64"
    )


# Marked nondeterministic only so the optimizer never copies it: a filter on
# its result would otherwise be inferred across a join and run the matcher
# a second time on the undeduplicated side.
text_ratio_at_least_udf = _text_ratio_at_least.asNondeterministic()


def character_tags(text: Column | str) -> Column:
    """One number for each character of a text, told apart by how often it occurred before.

    Two texts have as many tags in common as characters, repeats included.
    """
    characters = F.sort_array(F.split(text, ""))
    return F.transform(
        characters,
        lambda c, i: F.ascii(c).cast("bigint") * F.lit(1 << 32) + i + F.lit(1) - F.array_position(characters, c),
    )


def unit_rows(vectors) -> np.ndarray:
    """Stack vectors into a float64 matrix with rows scaled to unit length (zero rows stay zero)."""
    m = np.asarray([np.asarray(v, dtype=np.float64) for v in vectors], dtype=np.float64)
    if m.size == 0:
        return m.reshape(0, 0)
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    norms[norms == 0] = 1.0
    return m / norms


def unit_vector(c):
    """A vector column scaled to unit Euclidean length, as ``array<float>``."""
    norm = F.sqrt(F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return F.transform(c, lambda x: (x.cast("double") / norm).cast("float"))
