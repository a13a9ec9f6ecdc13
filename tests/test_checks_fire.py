"""Each data check finds violations planted in small made-up tables."""

import datetime as dt

from basketlens.operators import quality


def test_unique_and_not_null_checks_fire(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 2), (None, 3)], "k string, v int")
    models = {"t": df}
    dup = quality.check_unique(models, (("t", "k"),)).collect()
    assert [(r.value, r.occurrences) for r in dup] == [("a", 2)]
    nulls = {r.column_name: r.null_rows for r in quality.check_not_null(models, (("t", ("k", "v")),)).collect()}
    assert nulls == {"k": 2, "v": 1}


def test_relationship_orphans_future_and_bounds_fire(spark):
    fact = spark.createDataFrame(
        [("t1", dt.date(2024, 1, 1), "S", "Crisps"), ("t2", dt.date(2040, 1, 1), "S", "crisps"),
         ("t3", None, "S", "Crisps")],
        "transaction_id string, date_key date, store_name string, granular_category string",
    )
    calendar = spark.createDataFrame([(dt.date(2024, 1, 1),)], "date_key date")
    categories = spark.createDataFrame([("Crisps",)], "granular_category string")
    assert [tuple(r) for r in quality.check_relationship(fact, calendar).collect()] == [(dt.date(2040, 1, 1), 1)]
    assert [tuple(r) for r in quality.check_orphan_categories(fact, categories).collect()] == [("crisps", 1)]
    assert [r.transaction_id for r in quality.check_future_dates(fact, dt.date(2026, 7, 1)).collect()] == ["t2"]
    mart = spark.createDataFrame(
        [("2024-01", "c", "s", "b", 101.0), ("2024-01", "c", "s", "b2", None), ("2024-01", "c", "s", "b3", 50.0)],
        "year_month string, granular_category string, store_name string, brand_name string, penetration_pct double",
    )
    assert [r.brand_name for r in quality.check_penetration_bounds(mart).collect()] == ["b"]


def test_line_validation_orders_rules_and_counts_duplicates(spark):
    from basketlens.schemas import RECEIPT_LINES, RECEIPTS

    base = dict.fromkeys(RECEIPT_LINES.fieldNames())
    def line(**kw):
        row = dict(base, id="l", user_id="u", receipt_id="r1", item_price=1.0, date=dt.date(2024, 1, 1))
        row.update(kw)
        return tuple(row[c] for c in RECEIPT_LINES.fieldNames())

    lines = spark.createDataFrame(
        [line(), line(), line(), line(id=None), line(receipt_id="zz"), line(id="p", item_price=None),
         line(id="d", date=None)],
        RECEIPT_LINES,
    )
    receipts = spark.createDataFrame([("r1",) + (None,) * 13], RECEIPTS)
    reasons = sorted((r.reason or "") for r in quality.line_validation_quarantine(lines, receipts).collect())
    assert reasons == ["", "duplicate", "duplicate", "missing_date", "missing_key", "missing_price", "unknown_receipt"]
