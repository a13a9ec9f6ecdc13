"""Panel ratios in percent to two places, penetration and share: as Column expressions and as SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession

from basketlens.functions.numeric import percent


def penetration(buyers: Column | str, panel_size: Column | str) -> Column:
    """Buyers as a percentage of the panel, half away from zero to 2 places; NULL on an empty panel."""
    return percent(buyers, panel_size, 2)


def share(value: Column | str, total: Column | str) -> Column:
    """A value as a percentage of its total, half away from zero to 2 places; NULL on a zero total."""
    return percent(value, total, 2)


# The same exact half-away-from-zero rounding as the Column expressions.
PERCENT_OF = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}({part} DECIMAL(30, 6), {whole} DECIMAL(30, 6))
RETURNS DOUBLE COMMENT '{comment}'
RETURN CASE WHEN {whole} <> 0 THEN
  CAST((abs({part}) * 20000 + abs({whole})) DIV (abs({whole}) * 2) AS DOUBLE) / 100
  * CASE WHEN ({part} < 0) <> ({whole} < 0) THEN -1 ELSE 1 END
END
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Let SQL of this session call ``penetration(buyers, panel_size)`` and ``share(value, total)``."""
    for name, part, whole, comment in (
        ("penetration", "buyers", "panel_size", "Buyers as a percentage of the panel"),
        ("share", "value", "total", "A value as a percentage of its total"),
    ):
        spark.sql(PERCENT_OF.format(name=name, part=part, whole=whole, comment=comment))
