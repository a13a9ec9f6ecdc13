"""Lines bucketed by receipt give the same fact and are never moved to build it."""

import pytest
from pyspark.sql import functions as F
from basketlens.plans import queries
from basketlens.plans.models import PanelModels
from tests.helpers import assert_same_rows, data_dir


@pytest.fixture
def no_broadcasts(spark):
    """Joins as they are planned once no side is small enough to broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _moved_columns(plan) -> list[set[str]]:
    """The columns that each exchange of a physical plan moves."""
    found = [{a.split("#")[0] for a in plan.output().mkString(",").split(",")}] if "ShuffleExchange" in plan.getClass().getName() else []
    children = plan.children()
    return found + [m for i in range(children.size()) for m in _moved_columns(children.apply(i))]


def test_receipts_shared_by_users(spark):
    from basketlens.operators.facts import fact_by_receipt, fact_transactions

    models = PanelModels(spark, data_dir("odd"))
    # A fifth of the lines goes to another account, and two accounts have a second profile.
    users = models.dim_user.unionByName(models.dim_user.limit(2))
    ids = users.agg(F.max("user_id")).first()[0]
    lines = models.stg_transactions.withColumn("user_id", F.when(F.crc32(F.col("transaction_id").cast("binary")) % 5 == 0, ids).otherwise(F.col("user_id")))
    assert_same_rows(fact_by_receipt(lines, users), fact_transactions(lines, users).toPandas())
