"""Hand-computed cases for the flagship mart, the calendar and the exports."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from basketlens.operators import dimensions, marts
from basketlens.operators.facts import ENRICHED_COLUMNS
from basketlens.plans import queries
from basketlens.schemas import HOLIDAYS
from tests.helpers import data_dir


def _enriched(spark, rows):
    """Enriched lines from (user, receipt, store, brand, price, qty, unit_price, premium, discount)."""
    full = []
    for i, (user, receipt, store, brand, price, qty, unit, premium, discount) in enumerate(rows):
        d = dict.fromkeys(ENRICHED_COLUMNS)
        d.update(
            transaction_id=f"t{i}", date_key=dt.date(2025, 3, 3), receipt_id=receipt, user_key=user,
            item_price=price, quantity=qty if qty is not None else 1, unit_price=unit,
            is_premium=premium, is_discount=discount, panel_weight=1.0, store_name=store,
            brand_name=brand, granular_category="Crisps", parent_category="Snacks",
            year_month="2025-03", group_name="Food",
        )
        full.append(tuple(d[c] for c in ENRICHED_COLUMNS))
    schema = (
        "transaction_id string, date_key date, receipt_id string, user_key string, item_price double, "
        "quantity int, unit_price double, price_per_unit_measure double, health_score double, "
        "is_premium boolean, is_discount boolean, panel_weight double, store_name string, "
        "brand_name string, granular_category string, parent_category string, year_month string, "
        "year int, month_number int, month_name string, quarter_number int, week_of_year int, "
        "is_weekend boolean, is_belgian_holiday boolean, retailer_group string, store_type string, "
        "is_discounter boolean, is_private_label boolean, brand_retailer_owner string, "
        "manufacturer string, group_name string"
    )
    return spark.createDataFrame(full, schema)


def test_flagship_mart_hand_computed(spark):
    # Made-up lines: deposit, pending and NULL-category lines never reach the enriched view.
    lines = _enriched(spark, [
        ("u1", "r1", "S1", "A", 4.00, 2, 2.00, True, False),
        ("u1", "r2", "S1", "A", 3.00, None, 3.00, False, True),
        ("u2", "r3", "S1", "A", 3.00, 1, 3.00, False, False),
        ("u2", "r4", "S2", "B", 5.00, 1, 5.00, False, False),
        ("u3", "r5", "S2", None, 5.00, 1, 5.00, False, False),
    ])
    got = {r.store_name: r for r in marts.category_performance(lines).collect()}
    a, b = got["S1"], got["S2"]
    assert (a.unique_buyers, a.panel_size, a.penetration_pct, a.purchase_frequency) == (2, 3, 66.67, 1.5)
    assert (a.avg_spend_per_buyer, a.total_spend, a.total_units, a.avg_unit_price) == (5.0, 10.0, 4, 2.67)
    assert (a.category_share_pct, a.premium_spend_pct, a.discount_pct, a.total_transactions) == (50.0, 40.0, 30.0, 3)
    assert (b.unique_buyers, b.penetration_pct, b.purchase_frequency, b.total_spend) == (1, 33.33, 1.0, 5.0)
    assert (b.category_share_pct, b.premium_spend_pct, b.discount_pct) == (25.0, 0.0, 0.0)
    assert len(got) == 2


def test_half_away_from_zero_rounding(spark):
    from basketlens.functions.numeric import percent, ratio

    df = spark.createDataFrame([(1, 8, 1.005, 1), (-1, 8, -2.5, 1), (2, 3, 0.0, 0)], "n long, d long, x double, one long")
    rows = df.select(
        ratio("n", "d", 2).alias("r"), percent("n", "d", 2).alias("p"),
        ratio(F.col("x").cast("decimal(20,6)"), "one", 2).alias("x2"),
    ).collect()
    assert [tuple(r) for r in rows] == [(0.13, 12.5, 1.01), (-0.13, -12.5, -2.5), (0.67, 66.67, None)]


def test_calendar_attributes(spark):
    holidays = spark.createDataFrame(
        [(dt.date(2024, 12, 25), "Christmas", "Kerstmis", "Noel")], HOLIDAYS
    )
    cal = {r.date_key: r for r in dimensions.dim_time(spark, holidays).collect()}
    assert len(cal) == 2557
    sunday = cal[dt.date(2024, 1, 7)]
    assert (sunday.day_of_week, sunday.day_of_week_name, sunday.is_weekend) == (7, "Sunday", True)
    assert sunday.week_start == dt.date(2024, 1, 1)
    friday = cal[dt.date(2024, 1, 5)]
    assert (friday.day_of_week, friday.is_weekend) == (5, False)
    new_year_week = cal[dt.date(2024, 12, 30)]
    assert (new_year_week.week_of_year, new_year_week.iso_week_of_year, new_year_week.year) == (1, 1, 2024)
    xmas = cal[dt.date(2024, 12, 25)]
    assert xmas.is_belgian_holiday and xmas.holiday_name_nl == "Kerstmis"
    assert not cal[dt.date(2024, 12, 24)].is_belgian_holiday
    assert cal[dt.date(2024, 2, 10)].month_end == dt.date(2024, 2, 29)
    assert cal[dt.date(2024, 8, 10)].quarter_start == dt.date(2024, 7, 1)


def test_warehouse_rerun_is_identical(spark):
    from basketlens.plans.warehouse import build_warehouse
    from basketlens.sources import versions

    target = tempfile.mkdtemp(prefix="run-")
    first = {r.table_name: r.row_count for r in build_warehouse(spark, data_dir("odd"), target).collect()}
    second = {r.table_name: r.row_count for r in build_warehouse(spark, data_dir("odd"), target, full_refresh=True).collect()}
    assert first == second and len(first) == 12
    mart = versions.current(spark, os.path.join(target, "category_performance"))
    assert mart.count() == first["category_performance"]
