"""Cutting long jobs into steps that leave nothing behind but their result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_release(build: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint what ``build`` returns and let Spark delete the step's shuffle files at once.

    Spark notes the setting when the last operation of a DataFrame is added, so
    that has to happen inside ``build``.
    """
    conf = SparkSession.active().conf
    before = conf.get(RELEASE, "false")
    conf.set(RELEASE, "true")
    try:
        return build().checkpoint()
    finally:
        conf.set(RELEASE, before)
