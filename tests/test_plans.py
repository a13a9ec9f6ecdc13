"""Physical plans: filters and column pruning reach the scans, lookups broadcast, no Python in the marts."""

from basketlens.plans import queries
from basketlens.plans.models import PanelModels
from tests.helpers import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_lines(plan: str, table: str) -> list[str]:
    return [line for line in plan.split("\n") if "FileScan" in line and f"{table}.parquet" in line]


def test_reference_price_window_is_pushed_to_the_line_scan(spark):
    plan = _plan(PanelModels(spark, data_dir("sf0.01")).reference_prices)
    scans = _scan_lines(plan, "receipt_lines")
    assert scans
    assert all("GreaterThan(unit_price,0.0)" in s and "GreaterThanOrEqual(date," in s for s in scans)
    assert all("item_name" not in s and "weight_or_volume" not in s for s in scans)


def test_flagship_plan_broadcasts_lookups_and_stays_in_the_jvm(spark):
    plan = _plan(PanelModels(spark, data_dir("sf0.01")).category_performance)
    assert "BroadcastHashJoin" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    for scan in _scan_lines(plan, "receipt_lines"):
        assert "item_name" not in scan and "updated_at" not in scan


def test_enrichment_reads_the_lines_once_apart_from_user_activity(spark):
    models = PanelModels(spark, data_dir("sf0.01"))
    plan = _plan(models.enriched_transactions)
    # One scan feeds the lines, the other the activity of each panelist.
    assert len(_scan_lines(plan, "receipt_lines")) <= 2
    assert "hashpartitioning(brand_name" not in plan
