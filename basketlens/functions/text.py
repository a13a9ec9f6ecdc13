"""Text helpers shared by the cleaning and matching operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_filled(c: Column | str) -> Column:
    """True when the text is neither NULL nor ''. NULL never leaks out: the result is never NULL."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` removes only spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
