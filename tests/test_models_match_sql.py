"""Every warehouse model matches its independently written DuckDB statement."""

import pytest

from basketlens.operators import reference_sql
from basketlens.plans.models import PanelModels
from tests.helpers import assert_same_rows, data_dir, duck_for

MODELS = [
    "stg_transactions", "stg_receipts", "stg_users", "catalogue_ingest", "store_map_ingest",
    "stg_stores_osm", "stg_brands_off", "dim_time", "dim_category", "dim_store", "dim_brand",
    "dim_user", "fact_transactions", "enriched_transactions", "panel_size", "purchase_frequency",
    "reference_prices", "category_performance", "daily_category_store", "panel_summary",
]

ATTRIBUTE = {"catalogue_ingest": "raw_catalogue", "store_map_ingest": "raw_store_locations"}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def dataset(request, spark):
    folder = data_dir(request.param)
    return PanelModels(spark, folder), duck_for(folder)


@pytest.mark.parametrize("model", MODELS)
def test_model_matches_reference_sql(dataset, model):
    models, con = dataset
    df = getattr(models, ATTRIBUTE.get(model, model))
    expected = con.execute(reference_sql.reference_query(model)).fetchdf()
    assert_same_rows(df, expected)


QUERIES = [
    "brand_activity", "unmatched_brands", "drop_ignored_brands", "classify_private_label",
    "seed_store_lookup_build",
    
    "check_relationship", "check_orphan_categories", "check_future_dates",
    "check_penetration_bounds",
    "flag_promotions", "promo_intelligence",
    "line_validation_quarantine", "panel_weights", "weighted_category_performance",
    "seed_brand_lookup_build", "brand_index_build", "brand_top_k",
    "match_brands", "brand_review_queue", "resolve_brands",
    "daily_extract_load", "load_table_append", "check_unique", "check_not_null",
    "data_quality_report", "daily_warehouse_build", "publish_and_query",
]


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    path = data_dir(request.param)
    return path, duck_for(path)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, folder, name):
    from basketlens.plans import queries

    path, con = folder
    df = getattr(queries, name)(spark, path)
    expected = con.execute(reference_sql.reference_query(name)).fetchdf()
    assert_same_rows(df, expected)


def test_resolved_mart_matches_reference_sql(spark, folder):
    from basketlens.plans import queries

    path, con = folder
    df = queries.resolved_category_performance(spark, path)
    assert_same_rows(df, con.execute(reference_sql.RESOLVED_CATEGORY_PERFORMANCE_SQL).fetchdf())
