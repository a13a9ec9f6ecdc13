"""Ready-to-run jobs: each takes a session and a data set folder and returns a DataFrame.

These are the entry points a scheduler or an analyst calls. Each reads the raw
tables of ``data_dir`` and runs one model, report, check or job over them;
jobs that deliver files or tables write them under the session's output
folder (``spark.basketlens.output.dir``, else the warehouse directory) and
return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.panel import register_sql_functions
from basketlens.operators import (
    approximate,
    brand_matching,
    classifier,
    encoder,
    lookups,
    product_names,
    promotions,
    quality,
    weighting,
)
from basketlens.plans import warehouse
from basketlens.plans.models import PanelModels, stored_resolved_models
from basketlens.plans.stored import folder_of, store_model, store_table, stored_model
from basketlens.session import output_path, run_scratch
from basketlens.sources import extract, purge, versions
from basketlens.sources.sinks import write_csv, write_table
from basketlens.sources.tables import read_table


def _models(spark: SparkSession, data_dir: str) -> PanelModels:
    return PanelModels(spark, data_dir)


def _shared_enriched(spark: SparkSession, data_dir: str, scratch: str) -> PanelModels:
    """Models whose enriched lines are written once (under ``scratch``) for a job with several readers."""
    models = PanelModels(spark, data_dir)
    models.materialize("enriched_transactions", f"{scratch}/enriched_transactions")
    return models


def _stamp(run_date: dt.date | None = None) -> str:
    return (run_date or dt.date.today()).strftime("%Y%m%d")


# ---------------------------------------------------------------- ingest and loads

def daily_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the four operational tables into raw tables; rows loaded per table."""
    sources = {name: read_table(spark, data_dir, name) for name in extract.OPERATIONAL_TABLES}
    return extract.snapshot_tables(spark, sources, folder_of(spark, data_dir, "raw"))


def deleted_account_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase what deleted accounts have left in the stored raw tables; rows kept and removed per table.

    Works on the landed copy of ``data_dir``, which is made once for each state of its
    tables, and on the daily snapshot. A second run finds nothing to remove.
    """
    accounts = read_table(spark, data_dir, "app_users")
    landed = folder_of(spark, data_dir, "landed")
    inputs = versions.inputs_of(spark, data_dir, purge.PURGED_TABLES)
    if versions.current(spark, f"{landed}/loads", inputs) is None:
        for name in purge.PURGED_TABLES:
            write_table(read_table(spark, data_dir, name), f"{landed}/{name}")
        versions.publish(spark.createDataFrame([(inputs,)], "inputs string"), f"{landed}/loads", inputs)
    with run_scratch(spark, "purge") as scratch:
        purge.purge_deleted_accounts(spark, accounts, folder_of(spark, data_dir, "raw"), f"{scratch}/raw")
        return purge.purge_deleted_accounts(spark, accounts, landed, f"{scratch}/landed")


def load_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the receipt lines as one batch to the raw lines table; rows written."""
    rows = extract.load_table(read_table(spark, data_dir, "receipt_lines"), output_path(spark, "raw_appends", "receipt_lines"))
    return spark.createDataFrame([(rows,)], "rows_loaded bigint")


def catalogue_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalogue table of Belgian products; every run stores a new version."""
    return store_table(spark, _models(spark, data_dir).raw_catalogue, "raw", "catalogue")


def store_map_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw store-location table of chain grocery shops; every run stores a new version."""
    return store_table(spark, _models(spark, data_dir).raw_store_locations, "raw", "store_locations")


# ---------------------------------------------------------------- staging and dimensions

def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product lines of completed receipts, trimmed and defaulted, legacy categories mapped."""
    return _models(spark, data_dir).stg_transactions


def stg_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed receipts with trimmed text, savings defaulted and status upper-cased."""
    return _models(spark, data_dir).stg_receipts


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """App users with their profile gender (via the firebase uid); names dropped."""
    return _models(spark, data_dir).stg_users


def stg_stores_osm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw store locations with coordinates and a name, trimmed, phone dropped."""
    return _models(spark, data_dir).stg_stores_osm


def stg_brands_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue brands with product count and modal grade, processing group and category."""
    return _models(spark, data_dir).stg_brands_off


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar 2024-2030: ISO weeks, month and quarter bounds, weekend and holiday flags."""
    return _models(spark, data_dir).dim_time


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store chains with location count, usual city and province and mean coordinates."""
    return _models(spark, data_dir).dim_store


def dim_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated and observed brands with ownership and catalogue attributes."""
    return _models(spark, data_dir).dim_brand


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Granular -> parent -> group taxonomy without promotion and deposit categories."""
    return _models(spark, data_dir).dim_category


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panelists: pseudonymous key, gender, signup, activity totals, weight and active flag."""
    return _models(spark, data_dir).dim_user


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines of known panelists with the user id swapped for its key."""
    return _models(spark, data_dir).fact_transactions


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact line with calendar, store, brand and category attributes."""
    return _models(spark, data_dir).enriched_transactions


# ---------------------------------------------------------------- metrics and marts

def panel_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active panelists per month."""
    return _models(spark, data_dir).panel_size


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, trips and trips per buyer per month, category, store and brand."""
    return _models(spark, data_dir).purchase_frequency


def reference_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-window price statistics per brand, store and category."""
    return _models(spark, data_dir).reference_prices


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship mart, stored by month as its current version."""
    with run_scratch(spark, "category_performance") as scratch:
        mart = _shared_enriched(spark, data_dir, scratch).category_performance
        return store_model(spark, data_dir, "category_performance", mart, monthly=True)


def daily_category_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mart, stored by month as its current version."""
    mart = _models(spark, data_dir).daily_category_store
    return store_model(spark, data_dir, "daily_category_store", mart, monthly=True)


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly panel health in month order, stored as its current version."""
    summary = _models(spark, data_dir).panel_summary
    return store_model(spark, data_dir, "panel_summary", summary, monthly=True).orderBy(F.asc_nulls_last("year_month"))


def panel_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census weight per panelist (population share over panel share of the gender cell)."""
    census = weighting.census_frame(spark, weighting.DEFAULT_CENSUS)
    return weighting.panel_weights(_models(spark, data_dir).dim_user, census)


def weighted_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted and unweighted penetration, stored as a table."""
    with run_scratch(spark, "weighted_category_performance") as scratch:
        models = _shared_enriched(spark, data_dir, scratch)
        census = weighting.census_frame(spark, weighting.DEFAULT_CENSUS)
        weights = weighting.panel_weights(models.dim_user, census)
        result = weighting.weighted_category_performance(models.enriched_transactions, weights)
        return store_model(spark, data_dir, "weighted_category_performance", result)


def flag_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines priced well under their group's reference price."""
    models = _models(spark, data_dir)
    return promotions.flag_promotions(models.fact_transactions, models.reference_prices)


def promo_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly promotion mart, stored by month."""
    models = _models(spark, data_dir)
    flagged = promotions.flag_promotions(models.fact_transactions, models.reference_prices)
    return store_model(spark, data_dir, "promo_intelligence", promotions.promo_intelligence(flagged), monthly=True)


def approx_brand_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of monthly distinct buyers per brand, for large panels."""
    return approximate.approx_brand_reach(_models(spark, data_dir).enriched_transactions)


def approx_reference_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch median and 90th percentile of unit prices per group."""
    return approximate.approx_reference_prices(_models(spark, data_dir).fact_transactions)


# ---------------------------------------------------------------- reports and exports, from the stored marts

def stored_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship mart as the last build from these inputs stored it; built first if there is none."""
    return stored_model(spark, data_dir, "category_performance", category_performance)


def export_panel_summary(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The whole monthly panel summary as a headed CSV named ``panel_summary_YYYYMMDD``."""
    rows = stored_model(spark, data_dir, "panel_summary", panel_summary).orderBy(F.asc_nulls_last("year_month"))
    write_csv(rows, output_path(spark, "exports", f"panel_summary_{_stamp(run_date)}"))
    return rows


# ---------------------------------------------------------------- lookups and brand worklists

def classify_private_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Private-label flag and owner per raw line brand."""
    models = _models(spark, data_dir)
    return lookups.classify_private_label(lookups.raw_line_brands(models.receipt_lines), models.brand_master)


def seed_store_lookup_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store lookup from raw receipt names, also written as a headed CSV sorted by name."""
    models = _models(spark, data_dir)
    lookup = lookups.build_store_lookup(models.receipts, models.store_chains)
    write_csv(lookup, output_path(spark, "lookups", "store_lookup_csv"))
    return lookup


def seed_brand_lookup_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand lookup from line and catalogue brands, also written as a headed CSV sorted by name."""
    models = _models(spark, data_dir)
    lookup = lookups.build_brand_lookup(models.receipt_lines, models.raw_catalogue, models.brand_master)
    write_csv(lookup, output_path(spark, "lookups", "brand_lookup_csv"))
    return lookup


def brand_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw line brands by line count and distinct buyers, busiest first."""
    return lookups.brand_activity(_models(spark, data_dir).receipt_lines)


def unmatched_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw line brands that are not curated brands yet."""
    return _models(spark, data_dir).unmatched_brands


def drop_ignored_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched brands without the reviewed junk strings."""
    return _models(spark, data_dir).brands_to_match


# ---------------------------------------------------------------- brand matching

def brand_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors for every curated and observed brand string."""
    models = _models(spark, data_dir)
    texts = models.brand_master.select(F.col("master_brand").alias("text")).unionByName(
        lookups.raw_line_brands(models.receipt_lines).select(F.col("brand_name").alias("text"))
    )
    return encoder.encode_brands(texts, models.brand_vectors)


def brand_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand vector index, one row per brand name; every build stores a whole new version."""
    return store_table(spark, _models(spark, data_dir).brand_index, "master_data", "brand_index")


def brand_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each worklist brand's three most similar curated brands (exact cosine)."""
    return _models(spark, data_dir).brand_top_k


def approx_brand_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest curated brands by inverted-file search, for very large indexes."""
    return _models(spark, data_dir).approx_brand_top_k


def match_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each worklist brand's nearest curated brand with similarity and confidence."""
    return _models(spark, data_dir).brand_matches


def store_brand_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the worklist anew and store the matches for the jobs that resolve brands."""
    return store_model(spark, data_dir, "brand_matches", _models(spark, data_dir).brand_matches)


def brand_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches needing review, also written as a headed CSV."""
    matches = store_brand_matches(spark, data_dir)
    review = brand_matching.brand_review_queue(matches)
    write_csv(review.orderBy("input_brand"), output_path(spark, "master_data", "brand_review_csv"))
    counts = matches.agg(
        F.count_if(F.col("is_confident")).alias("confident_count"),
        F.count_if(~F.col("is_confident")).alias("review_count"),
    )
    write_table(counts, output_path(spark, "master_data", "brand_review_counts"))
    return review


def resolve_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines with confidently matched brands replaced by canonical ones, by the stored matches."""
    matches = stored_model(spark, data_dir, "brand_matches", store_brand_matches)
    return brand_matching.resolve_brands(_models(spark, data_dir).stg_transactions, matches)


def resolved_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship mart after folding brand variants into canonical brands."""
    with run_scratch(spark, "resolved_category_performance") as scratch:
        models = stored_resolved_models(_models(spark, data_dir), scratch)
        models.materialize("enriched_transactions", f"{scratch}/enriched_transactions")
        return store_model(spark, data_dir, "resolved_category_performance", models.category_performance, monthly=True)


def brand_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling families of raw brands linked by near-identical vectors."""
    models = _models(spark, data_dir)
    return brand_matching.brand_variant_clusters(
        lookups.raw_line_brands(models.receipt_lines), models.brand_vectors, models.brand_master
    )


# ---------------------------------------------------------------- store matching


# ---------------------------------------------------------------- categories and products


def product_name_dedup_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate product names grouped transitively."""
    return product_names.product_name_dedup_groups(_models(spark, data_dir).stg_transactions)


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category and confidence for product names not yet curated."""
    models = _models(spark, data_dir)
    return classifier.category_classifier(models.product_categories, models.stg_transactions, models.dim_category)


# ---------------------------------------------------------------- data quality

LINE_TABLES = ("stg_transactions", "fact_transactions", "enriched_transactions")


def _stored_check_models(
    spark: SparkSession, data_dir: str, scratch: str, names: tuple[str, ...] = LINE_TABLES
) -> PanelModels:
    """Models whose line-grain tables ``names`` are written once for the many checks that read them."""
    models = _models(spark, data_dir)
    for name in names:
        models.materialize(name, f"{scratch}/{name}")
    return models


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values repeated in declared unique columns."""
    with run_scratch(spark, "check_unique") as scratch:
        # Of the fact and the enriched lines only a few columns are checked, each once.
        models = _stored_check_models(spark, data_dir, scratch, ("stg_transactions",))
        repeated = quality.check_unique(models.check_inputs())
        return store_table(spark, repeated, "checks", "check_unique")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of declared not-null columns."""
    with run_scratch(spark, "check_not_null") as scratch:
        missing = quality.check_not_null(_stored_check_models(spark, data_dir, scratch).check_inputs())
        return store_table(spark, missing, "checks", "check_not_null")


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact dates missing from the calendar."""
    models = _models(spark, data_dir)
    return quality.check_relationship(models.fact_transactions, models.dim_time)


def check_orphan_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact categories missing from the category dimension."""
    models = _models(spark, data_dir)
    return quality.check_orphan_categories(models.fact_transactions, models.dim_category)


def check_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines dated after the run date."""
    return quality.check_future_dates(_models(spark, data_dir).fact_transactions)


def check_penetration_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart cells with penetration outside 0-100%."""
    return quality.check_penetration_bounds(stored_category_performance(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check's failure count; violating rows are kept under the output folder."""
    with run_scratch(spark, "data_quality_report") as scratch:
        models = _stored_check_models(spark, data_dir, scratch)
        models.materialize("category_performance", f"{scratch}/category_performance")
        return warehouse.data_quality_report(models, output_path(spark, "checks"))


def line_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw lines: valid ones to the clean table, failing ones with a reason to quarantine."""
    models = _models(spark, data_dir)
    validated = quality.validate_lines(models.receipt_lines, models.receipts)
    stored = store_table(spark, validated, "validation", "validated_lines")
    write_table(stored.where(F.col("is_valid")).drop("reason", "is_valid"), output_path(spark, "validation", "clean_lines"))
    write_table(stored.where(~F.col("is_valid")).drop("is_valid"), output_path(spark, "validation", "quarantine"))
    return stored.select("id", "receipt_id", "is_valid", "reason")


# ---------------------------------------------------------------- end-to-end jobs

def daily_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily build of all twelve tables plus data checks; rows per table."""
    return warehouse.build_warehouse(spark, data_dir, output_path(spark, "warehouse"))


PUBLISHED_MODELS = (
    "stg_transactions", "stg_receipts", "stg_users", "stg_stores_osm", "stg_brands_off", "dim_time", "dim_store", "dim_brand",
    "dim_category", "dim_user", "fact_transactions", "enriched_transactions", "panel_size",
    "purchase_frequency", "reference_prices", "category_performance", "daily_category_store",
    "panel_summary",
)

# An analyst question over the published models: spend and reach of each
# parent category in one month, with the month passed as a parameter.
CATEGORY_MONTH_QUESTION = """
SELECT c.parent_category,
       count(DISTINCT c.brand_name) AS brands,
       sum(c.total_spend) AS total_spend,
       max(c.penetration_pct) AS best_penetration
FROM category_performance c
WHERE c.year_month = :year_month
GROUP BY c.parent_category
ORDER BY total_spend DESC, c.parent_category
"""


def publish(models: PanelModels, names=PUBLISHED_MODELS) -> None:
    """Expose each model as a temporary view under its own name."""
    for name in names:
        getattr(models, name).createOrReplaceTempView(name)


def publish_and_query(spark: SparkSession, data_dir: str, sql: str = CATEGORY_MONTH_QUESTION,
                      args: dict | None = None) -> DataFrame:
    """Publish every model as a view and answer a parameterised SQL question over them.

    Lines and marts are read as the last build stored them, and stored first if none did,
    so that no question computes them again. Questions can call ``penetration`` and ``share``.
    """
    models = _models(spark, data_dir)
    for name in ("stg_transactions", "fact_transactions", "enriched_transactions", *warehouse.PARTITIONED):
        models.serve(name, stored_model(spark, data_dir, name, lambda *_: store_model(
            spark, data_dir, name, getattr(models, name), monthly=name in warehouse.PARTITIONED
        )))
    publish(models)
    register_sql_functions(spark)
    return spark.sql(sql, args=args or {"year_month": "2025-03"})
