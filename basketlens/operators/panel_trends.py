"""How brands, shares and prices change over time, and which receipts were scanned twice.

Each function first reduces lines to the grain that its figures count. Sums over
buyers are then taken from that grain, so no brand is paired with the buyers of others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.numeric import exact_sum, from_micro, micro, round_micro, unrounded_ratio
from basketlens.functions.text import is_filled

DEFAULT_AS_OF = dt.date(2026, 7, 1)
DEFAULT_LAUNCHED_FROM = dt.date(2025, 1, 1)


def repeated_receipt_scans(receipts: DataFrame) -> DataFrame:
    """Each staged receipt with the first scan of the same paper receipt.

    Scans agree in store, date, minute and amount to the cent. A receipt that lacks
    one of these is a scan of its own. Only paper receipts with several scans are
    joined back, so a common value does not gather all receipts in one task.
    """
    paper = ["store", "receipt_date", "minute", "cents"]
    known = is_filled("store_name") & is_filled("receipt_time")
    keyed = receipts.select(
        "receipt_id",
        "created_at",
        F.when(known, F.upper("store_name")).alias("store"),
        "receipt_date",
        F.substring("receipt_time", 1, 5).alias("minute"),
        F.round(micro("total_amount") / 10_000).cast("bigint").alias("cents"),
    )
    repeated = (
        keyed.dropna(subset=paper)
        .groupBy(*paper)
        .agg(
            F.min_by("receipt_id", F.struct("created_at", "receipt_id")).alias("first_id"),
            F.count(F.lit(1)).alias("scans"),
        )
        .where(F.col("scans") > 1)
    )
    original = F.coalesce("first_id", "receipt_id")
    return keyed.join(repeated, paper, "left").select(
        "receipt_id",
        original.alias("original_receipt_id"),
        F.coalesce("scans", F.lit(1)).cast("bigint").alias("scan_count"),
        (F.col("receipt_id") != original).alias("is_repeat"),
    )


def brand_growth_drivers(fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each brand's change in spend over the last year, split by what has caused it.

    Spend is panel x penetration x trips per buyer x spend per trip. Each factor gets
    its logarithmic share of the change, so the four effects add up to it.
    """
    day = F.lit(as_of)
    now = F.col("date_key") >= F.add_months(day, -12)
    years = fact.where((F.col("date_key") < day) & (F.col("date_key") >= F.add_months(day, -24))).withColumn("now", now)
    brand = ["parent_category", "brand_name"]
    trips = (
        years.where(is_filled("brand_name"))
        .groupBy(*brand, "now", "user_key", "receipt_id")
        .agg(F.coalesce(exact_sum("item_price"), F.lit(0)).alias("spend"))
    )
    periods = trips.groupBy(*brand, "now").agg(
        F.sum("spend").alias("spend"),
        F.count_distinct("user_key").alias("buyers"),
        F.count_distinct("receipt_id").alias("trips"),
    )

    def in_period(column: str, is_now: bool) -> Column:
        return F.max(F.when(F.col("now") == F.lit(is_now), F.col(column)))

    brands = periods.groupBy(*brand).agg(
        *[in_period(c, is_now).alias(f"{c}_{name}") for c in ("spend", "buyers", "trips") for name, is_now in (("before", False), ("now", True))]
    ).fillna(0, ["spend_before", "spend_now"])
    panels = years.groupBy("now").agg(F.count_distinct("user_key").alias("panel"))
    panel = panels.agg(in_period("panel", False).alias("panel_before"), in_period("panel", True).alias("panel_now"))

    before, after = F.col("spend_before"), F.col("spend_now")
    change = from_micro(after - before)
    weight = F.when(before == after, from_micro(after)).otherwise(change / F.log(after / before))

    def growth(column: str) -> Column:
        return F.log(F.col(f"{column}_now") / F.col(f"{column}_before"))

    both = (before > 0) & (after > 0)
    effects = {
        "panel_effect": growth("panel"),
        "penetration_effect": growth("buyers") - growth("panel"),
        "frequency_effect": growth("trips") - growth("buyers"),
        "basket_effect": growth("spend") - growth("trips"),
    }
    # The panel is a single row.
    return brands.crossJoin(F.broadcast(panel)).select(
        *brand,
        round_micro(before, 2).alias("spend_before"),
        round_micro(after, 2).alias("spend_now"),
        round_micro(after - before, 2).alias("spend_change"),
        *[F.when(both, F.round(weight * effect, 2)).alias(name) for name, effect in effects.items()],
    )


def share_change_significance(fact: DataFrame) -> DataFrame:
    """Each brand's share of its category against the same quarter a year earlier, with its standard error.

    The error is that of a ratio over panelists. The squares it sums over all buyers of
    the category follow from sums over the brand's own buyers and sums over the category.
    """
    market = ["quarter_start", "parent_category"]
    quarter = F.trunc("date_key", "quarter")
    spend = (
        fact.where(F.col("date_key").isNotNull())
        .groupBy("parent_category", "user_key", "brand_name", quarter.alias("quarter"))
        .agg(F.coalesce(exact_sum("item_price"), F.lit(0)).alias("spend"))
    )
    # A quarter is "now" in its own comparison and "before" in that of the year after.
    sides = F.array(
        F.struct(F.col("quarter").alias("quarter_start"), F.col("spend").alias("y1"), F.lit(0).cast("bigint").alias("y0")),
        F.struct(F.add_months("quarter", 12).alias("quarter_start"), F.lit(0).cast("bigint").alias("y1"), F.col("spend").alias("y0")),
    )
    bought = (
        spend.select("parent_category", "user_key", "brand_name", F.explode(sides).alias("side"))
        .groupBy("side.quarter_start", "parent_category", "user_key", "brand_name")
        .agg(F.sum("side.y1").alias("y1"), F.sum("side.y0").alias("y0"))
    )
    buyer = Window.partitionBy(*market, "user_key")
    bought = bought.withColumn("x1", F.sum("y1").over(buyer)).withColumn("x0", F.sum("y0").over(buyer))

    def product_sum(a: str, b: str) -> Column:
        return F.sum(from_micro(a) * from_micro(b)).alias(f"{a}{b}")

    buyers = bought.groupBy(*market, "user_key").agg(F.first("x1").alias("x1"), F.first("x0").alias("x0"))
    markets = (
        buyers.groupBy(*market)
        .agg(
            F.count(F.lit(1)).alias("n"),
            from_micro(F.sum("x1")).alias("total1"),
            from_micro(F.sum("x0")).alias("total0"),
            *[product_sum(a, b) for a, b in (("x1", "x1"), ("x1", "x0"), ("x0", "x0"))],
        )
        .where((F.col("total1") > 0) & (F.col("total0") > 0))
        .withColumnsRenamed({"quarter_start": "market_quarter", "parent_category": "market_category"})
    )
    pairs = [("y1", "y1"), ("y1", "y0"), ("y0", "y0"), ("y1", "x1"), ("y1", "x0"), ("y0", "x1"), ("y0", "x0")]
    brands = (
        bought.where(is_filled("brand_name"))
        .groupBy(*market, "brand_name")
        .agg(from_micro(F.sum("y1")).alias("brand1"), from_micro(F.sum("y0")).alias("brand0"), *[product_sum(a, b) for a, b in pairs])
    )
    same_market = (F.col("quarter_start") == F.col("market_quarter")) & F.col("parent_category").eqNullSafe(F.col("market_category"))
    t1, t0 = F.col("total1"), F.col("total0")
    s1, s0 = F.col("brand1") / t1, F.col("brand0") / t0
    own = F.col("y1y1") / t1**2 - 2 * F.col("y1y0") / (t1 * t0) + F.col("y0y0") / t0**2
    mixed = s1 * (F.col("y1x1") / t1**2 - F.col("y0x1") / (t1 * t0)) - s0 * (F.col("y1x0") / (t1 * t0) - F.col("y0x0") / t0**2)
    category = s1**2 * F.col("x1x1") / t1**2 - 2 * s1 * s0 * F.col("x1x0") / (t1 * t0) + s0**2 * F.col("x0x0") / t0**2
    squares = F.greatest(own - 2 * mixed + category, F.lit(0.0))
    n = F.col("n")
    error = F.when(n > 1, 100 * F.sqrt(n / (n - 1) * squares))
    return (
        brands.join(markets, same_market)
        .select(
            *market,
            "brand_name",
            F.round(100 * s1, 4).alias("share_pct"),
            F.round(100 * s0, 4).alias("previous_share_pct"),
            F.round(100 * (s1 - s0), 4).alias("change_points"),
            F.round(error, 4).alias("standard_error"),
        )
        .withColumn("is_significant", F.abs("change_points") > 1.96 * F.col("standard_error"))
    )


def grocery_price_index(fact: DataFrame, as_of: dt.date = DEFAULT_AS_OF, months: int = 24) -> DataFrame:
    """Monthly price index of each parent category, 100 in its first month.

    Two months are compared by the products sold in both, weighted by their share of
    spend. Each month is compared with the first by way of every month between which
    products can be matched, so new and dropped products cause no drift.
    """
    this_month = F.trunc(F.lit(as_of), "month")
    product = ["parent_category", "brand_name", "normalized_name"]
    sold = (
        fact.where(
            (F.col("item_price") > 0)
            & (F.col("quantity") > 0)
            & (F.col("date_key") < this_month)
            & (F.col("date_key") >= F.add_months(this_month, -months))
        )
        .groupBy(*product, F.trunc("date_key", "month").alias("month"))
        .agg(from_micro(exact_sum("item_price")).alias("spend"), F.sum("quantity").alias("units"))
        .withColumn("log_price", F.log(F.col("spend") / F.col("units")))
    )
    # A product has at most one entry per month, so its pairs of months are few.
    by_month = sold.groupBy(*product).agg(F.collect_list(F.struct("month", "spend", "log_price")).alias("sales"))
    pairs = by_month.select("parent_category", "sales", F.explode("sales").alias("a")).select(
        "parent_category", "a", F.explode("sales").alias("b")
    )
    rise = F.col("b.log_price") - F.col("a.log_price")
    compared = pairs.groupBy("parent_category", F.col("a.month").alias("from_month"), F.col("b.month").alias("to_month")).agg(
        (
            F.sum(F.col("a.spend") * rise) / F.sum("a.spend") / 2 + F.sum(F.col("b.spend") * rise) / F.sum("b.spend") / 2
        ).alias("log_index")
    )
    rows = sold.groupBy("parent_category", "month").agg(F.count(F.lit(1)).alias("product_count"))
    first = F.min("from_month").over(Window.partitionBy("parent_category"))
    compared = compared.withColumn("first_month", first)
    start = compared.where(F.col("from_month") == F.col("first_month")).select(
        F.col("parent_category").alias("category"), F.col("to_month").alias("via"), F.col("log_index").alias("log_to_via")
    )
    linked = (
        compared.join(start, F.col("parent_category").eqNullSafe(F.col("category")) & (F.col("from_month") == F.col("via")))
        .groupBy(F.col("parent_category").alias("category"), "to_month")
        .agg((100 * F.exp(F.avg(F.col("log_to_via") + F.col("log_index")))).alias("price_index"))
    )
    return rows.join(
        linked, F.col("parent_category").eqNullSafe(F.col("category")) & (F.col("month") == F.col("to_month")), "left"
    ).select("parent_category", F.date_format("month", "yyyy-MM").alias("year_month"), "product_count", "price_index")


def launch_trial_repeat(
    fact: DataFrame, launched_from: dt.date = DEFAULT_LAUNCHED_FROM, as_of: dt.date = DEFAULT_AS_OF, days: int = 28
) -> DataFrame:
    """Buyers who have tried each new brand, and who came back, by the end of each period since its launch.

    Buyers are counted by the dates on which they start to count, so launches are
    joined with pairs of dates, of which a calendar has few, and never with buyers.
    """
    # A struct, so that a missing category equals itself when joined.
    category = F.struct("granular_category").alias("category")
    lines = fact.where(F.col("date_key") < F.lit(as_of)).select(category, "brand_name", "user_key", "date_key")

    def period(date: str) -> Column:
        return F.floor(F.datediff(date, "launch_date") / days).cast("int")

    own_dates = F.sort_array(F.collect_set("date_key"))
    bought = (
        lines.where(is_filled("brand_name"))
        .groupBy("brand_name", "category", "user_key")
        .agg(own_dates.alias("dates"))
        .groupBy("brand_name", "category", F.get("dates", F.lit(0)).alias("first"), F.get("dates", F.lit(1)).alias("second"))
        .agg(F.count(F.lit(1)).alias("buyers"))
        .withColumn("launch_date", F.min("first").over(Window.partitionBy("brand_name", "category")))
        .where(F.col("launch_date") >= F.lit(launched_from))
    )
    launch = ["brand_name", "category", "launch_date"]
    trials = bought.groupBy(*launch, period("first").alias("period")).agg(F.sum("buyers").alias("tried"))
    repeats = bought.where(F.col("second").isNotNull()).groupBy(*launch, period("second").alias("period")).agg(
        F.sum("buyers").alias("returned")
    )
    # Someone starts to count for a launch on the first date from it on: the date before was earlier than the launch.
    visits = lines.select("category", "user_key", "date_key").distinct()
    before = F.lag("date_key").over(Window.partitionBy("category", "user_key").orderBy("date_key"))
    steps = visits.withColumn("before", before).groupBy("category", "before", "date_key").agg(F.count(F.lit(1)).alias("buyers"))
    launches = bought.select(*launch).distinct()
    reached = (
        launches.select("category", "launch_date").distinct()
        .join(steps, "category")
        .where((F.col("date_key") >= F.col("launch_date")) & (F.col("before").isNull() | (F.col("before") < F.col("launch_date"))))
        .groupBy("category", "launch_date", period("date_key").alias("period"))
        .agg(F.sum("buyers").alias("reached"))
    )
    last = F.floor((F.datediff(F.lit(as_of), "launch_date") - 1) / days).cast("int")
    periods = launches.withColumn("period", F.explode(F.sequence(F.lit(0), last)))
    so_far = Window.partitionBy(*launch).orderBy("period")

    def until_then(column: str) -> Column:
        return F.coalesce(F.sum(column).over(so_far), F.lit(0))

    counted = (
        periods.join(trials, [*launch, "period"], "left")
        .join(repeats, [*launch, "period"], "left")
        .join(reached, ["category", "launch_date", "period"], "left")
        .select(
            "brand_name", "category.granular_category", "launch_date", "period",
            until_then("tried").alias("trial_buyers"),
            until_then("returned").alias("repeat_buyers"),
            until_then("reached").alias("category_buyers"),
        )
    )
    return counted.withColumn("trial_pct", unrounded_ratio("trial_buyers", "category_buyers", 100.0)).withColumn(
        "repeat_pct", unrounded_ratio("repeat_buyers", "trial_buyers", 100.0)
    )


def disclosure_safe_extract(fact: DataFrame, min_buyers: int = 5) -> DataFrame:
    """Monthly brand figures per category and store, each of at least ``min_buyers`` buyers.

    Smaller brands are shown as one row without a name. If they are still too few
    together, the smallest of the other brands joins them; without one, nothing is shown.
    """
    # A struct, so that missing keys equal themselves when joined.
    group = F.struct(F.date_format("date_key", "yyyy-MM").alias("year_month"), "parent_category", "store_name").alias("group")
    buyers = (
        fact.where(F.col("date_key").isNotNull() & is_filled("brand_name"))
        .groupBy(group, "brand_name", "user_key")
        .agg(F.coalesce(exact_sum("item_price"), F.lit(0)).alias("spend"), F.sum("quantity").alias("units"))
    )
    brands = buyers.groupBy("group", "brand_name").agg(F.count(F.lit(1)).alias("brand_buyers"))
    small = F.col("brand_buyers") < min_buyers
    sized = buyers.join(brands, ["group", "brand_name"]).withColumn("small", small)
    together = sized.where("small").groupBy("group").agg(F.count_distinct("user_key").alias("small_buyers"))
    next_brand = brands.where(~small).groupBy("group").agg(F.min(F.struct("brand_buyers", "brand_name")).alias("next"))
    too_few = F.coalesce(F.col("small_buyers") < min_buyers, F.lit(False))
    combined = F.col("small") | (too_few & (F.col("brand_name") == F.col("next.brand_name")))
    return (
        sized.join(together, "group", "left")
        .join(next_brand, "group", "left")
        .where(~too_few | F.col("next").isNotNull())
        .groupBy("group", F.when(~combined, F.col("brand_name")).alias("shown"))
        .agg(
            F.count_distinct("brand_name").alias("brand_count"),
            F.count_distinct("user_key").alias("unique_buyers"),
            from_micro(F.sum("spend")).alias("total_spend"),
            F.sum("units").cast("bigint").alias("total_units"),
        )
        .select("group.*", F.col("shown").alias("brand_name"), "brand_count", "unique_buyers", "total_spend", "total_units")
    )
