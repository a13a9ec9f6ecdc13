"""The model graph of one data set: raw tables to staging, dimensions, fact and marts.

``PanelModels`` wires the operators together lazily. Each attribute is a
DataFrame plan built on first use and shared by everything downstream, so a
job that needs several marts composes one plan rather than re-deriving the
chain. Nothing is computed until an action or a write runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import (
    brand_matching,
    dimensions,
    encoder,
    facts,
    lookups,
    marts,
    metrics,
    quality,
    staging,
)
from basketlens.sources.catalogue import catalogue_ingest
from basketlens.sources.sinks import read_written, write_table
from basketlens.sources.store_map import store_map_ingest
from basketlens.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 7, 1)

RAW_ATTRIBUTES = frozenset(
    (
        "receipt_lines", "receipts", "app_users", "user_profiles", "product_pages", "map_elements",
        "store_chains", "category_tree", "holidays", "brand_master", "brand_vectors",
        "product_categories",
    )
)


class PanelModels:
    """Lazily built models over the raw tables found in ``data_dir``.

    ``overrides`` replaces a raw table or a model by name with a caller's
    DataFrame (for example a streamed or already-written table). With
    ``lines_by_receipt`` the fact is planned for lines bucketed by receipt.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        as_of: dt.date = DEFAULT_AS_OF,
        overrides: dict[str, DataFrame] | None = None,
        lines_by_receipt: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.lines_by_receipt = lines_by_receipt
        self._overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if self.data_dir is None:
            raise ValueError(f"no data folder and no table given for {name!r}")
        return read_table(self.spark, self.data_dir, name)

    def _model(self, name: str, build) -> DataFrame:
        return self._overrides[name] if name in self._overrides else build()

    def materialize(self, name: str, path: str) -> DataFrame:
        """Write one model to ``path`` and serve it from there from now on.

        Used when several outputs read the same model in one job, so the
        lineage behind it runs once; each reader then scans only the Parquet
        columns it needs.
        """
        df = getattr(self, name)
        write_table(df, path)
        return self.serve(name, read_written(self.spark, path, df.schema))

    def serve(self, name: str, stored: DataFrame) -> DataFrame:
        """Use ``stored`` for one model from now on; models after it are planned anew."""
        self._overrides[name] = stored
        for attr in list(self.__dict__):
            if isinstance(self.__dict__[attr], DataFrame) and attr not in RAW_ATTRIBUTES:
                del self.__dict__[attr]
        return stored

    def encode_brands_with(self, encode: Callable[[list[str]], object], path: str) -> DataFrame:
        """Encode all curated and observed brands with ``encode`` and match with these vectors from now on.

        The vectors are stored at ``path``, so the index and the queries share one run of the encoder.
        """
        texts = self.brand_master.select(F.col("master_brand").alias("text")).union(
            lookups.raw_line_brands(self.receipt_lines)
        )
        self.__dict__.pop("brand_vectors", None)
        self._overrides["brand_vectors"] = encoder.encode_texts(texts.distinct(), encode)
        stored = self.materialize("brand_vectors", path)
        self.__dict__["brand_vectors"] = stored
        return stored

    # raw inputs
    @cached_property
    def receipt_lines(self) -> DataFrame:
        return self.table("receipt_lines")

    @cached_property
    def receipts(self) -> DataFrame:
        return self.table("receipts")

    @cached_property
    def app_users(self) -> DataFrame:
        return self.table("app_users")

    @cached_property
    def user_profiles(self) -> DataFrame:
        return self.table("user_profiles")

    @cached_property
    def product_pages(self) -> DataFrame:
        return self.table("product_pages")

    @cached_property
    def map_elements(self) -> DataFrame:
        return self.table("map_elements")

    @cached_property
    def store_chains(self) -> DataFrame:
        return self.table("store_chains")

    @cached_property
    def category_tree(self) -> DataFrame:
        return self.table("category_tree")

    @cached_property
    def holidays(self) -> DataFrame:
        return self.table("holidays")

    @cached_property
    def brand_master(self) -> DataFrame:
        return self.table("brand_master")

    @cached_property
    def brand_vectors(self) -> DataFrame:
        return self.table("brand_vectors")

    @cached_property
    def product_categories(self) -> DataFrame:
        return self.table("product_categories")

    # ingest
    @cached_property
    def raw_catalogue(self) -> DataFrame:
        return self._model("raw_catalogue", lambda: catalogue_ingest(self.product_pages))

    @cached_property
    def raw_store_locations(self) -> DataFrame:
        return self._model(
            "raw_store_locations", lambda: store_map_ingest(self.map_elements, self.store_chains)
        )

    # staging
    @cached_property
    def stg_transactions(self) -> DataFrame:
        return self._model(
            "stg_transactions", lambda: staging.stg_transactions(self.receipt_lines, self.receipts)
        )

    @cached_property
    def stg_receipts(self) -> DataFrame:
        return self._model("stg_receipts", lambda: staging.stg_receipts(self.receipts))

    @cached_property
    def stg_users(self) -> DataFrame:
        return self._model("stg_users", lambda: staging.stg_users(self.app_users, self.user_profiles))

    @cached_property
    def stg_stores_osm(self) -> DataFrame:
        return self._model("stg_stores_osm", lambda: staging.stg_stores_osm(self.raw_store_locations))

    @cached_property
    def stg_brands_off(self) -> DataFrame:
        return self._model("stg_brands_off", lambda: staging.stg_brands_off(self.raw_catalogue))

    # dimensions
    @cached_property
    def dim_time(self) -> DataFrame:
        return self._model("dim_time", lambda: dimensions.dim_time(self.spark, self.holidays))

    @cached_property
    def dim_store(self) -> DataFrame:
        return self._model("dim_store", lambda: dimensions.dim_store(self.store_chains, self.stg_stores_osm))

    @cached_property
    def dim_brand(self) -> DataFrame:
        return self._model(
            "dim_brand",
            lambda: dimensions.dim_brand(self.brand_master, self.stg_brands_off, self.stg_transactions),
        )

    @cached_property
    def dim_category(self) -> DataFrame:
        return self._model("dim_category", lambda: dimensions.dim_category(self.category_tree))

    @cached_property
    def dim_user(self) -> DataFrame:
        return self._model(
            "dim_user", lambda: dimensions.dim_user(self.stg_users, self.stg_transactions, self.as_of)
        )

    # fact and enriched view
    @cached_property
    def fact_transactions(self) -> DataFrame:
        build = facts.fact_by_receipt if self.lines_by_receipt else facts.fact_transactions
        return self._model("fact_transactions", lambda: build(self.stg_transactions, self.dim_user))

    @cached_property
    def enriched_transactions(self) -> DataFrame:
        return self._model(
            "enriched_transactions",
            lambda: facts.enrich_transactions(
                self.fact_transactions,
                self.dim_time,
                self.store_chains,
                dimensions.curated_brands(self.brand_master),
                self.dim_category,
            ),
        )

    # intermediate tables
    @cached_property
    def panel_size(self) -> DataFrame:
        return self._model("panel_size", lambda: metrics.panel_size(self.enriched_transactions))

    @cached_property
    def purchase_frequency(self) -> DataFrame:
        return self._model(
            "purchase_frequency", lambda: metrics.purchase_frequency(self.enriched_transactions)
        )

    @cached_property
    def reference_prices(self) -> DataFrame:
        return self._model(
            "reference_prices", lambda: metrics.reference_prices(self.fact_transactions, self.as_of)
        )

    # marts
    @cached_property
    def category_performance(self) -> DataFrame:
        return self._model(
            "category_performance",
            lambda: marts.category_performance(self.enriched_transactions, self.panel_size),
        )

    @cached_property
    def daily_category_store(self) -> DataFrame:
        return self._model(
            "daily_category_store", lambda: marts.daily_category_store(self.enriched_transactions)
        )

    @cached_property
    def panel_summary(self) -> DataFrame:
        return self._model("panel_summary", lambda: marts.panel_summary(self.enriched_transactions))

    # brand master data
    @cached_property
    def brand_index(self) -> DataFrame:
        return self._model(
            "brand_index", lambda: brand_matching.brand_index_build(self.brand_master, self.brand_vectors)
        )

    @cached_property
    def unmatched_brands(self) -> DataFrame:
        return self._model(
            "unmatched_brands", lambda: lookups.unmatched_brands(self.receipt_lines, self.brand_master)
        )

    @cached_property
    def brands_to_match(self) -> DataFrame:
        return self._model("brands_to_match", lambda: lookups.drop_ignored_brands(self.unmatched_brands))

    @cached_property
    def brand_top_k(self) -> DataFrame:
        return self._model(
            "brand_top_k",
            lambda: brand_matching.brand_top_k(
                brand_matching.query_vectors(self.brands_to_match, self.brand_vectors),
                brand_matching.index_source_vectors(self.brand_index, self.brand_vectors),
            ),
        )

    @cached_property
    def approx_brand_top_k(self) -> DataFrame:
        return self._model(
            "approx_brand_top_k",
            lambda: brand_matching.approx_brand_top_k(
                brand_matching.query_vectors(self.brands_to_match, self.brand_vectors),
                brand_matching.index_source_vectors(self.brand_index, self.brand_vectors),
            ),
        )

    @cached_property
    def brand_matches(self) -> DataFrame:
        return self._model(
            "brand_matches",
            lambda: brand_matching.match_brands(self.brands_to_match, self.brand_top_k, self.brand_index),
        )

    # checks
    def check_inputs(self) -> dict[str, DataFrame]:
        names = [n for n, _ in quality.UNIQUE_DECLARATIONS] + [n for n, _ in quality.NOT_NULL_DECLARATIONS]
        return {n: getattr(self, n) for n in dict.fromkeys(names)} | {
            "category_performance": self.category_performance
        }

    def checks(self) -> dict[str, DataFrame]:
        return quality.run_checks(self.check_inputs(), self.as_of)


def resolved_models(models: PanelModels) -> PanelModels:
    """The same data set with confident brand matches folded into canonical brands before the fact."""
    resolved = brand_matching.resolved_staged_lines(models.stg_transactions, models.brand_matches)
    return PanelModels(
        models.spark,
        models.data_dir,
        models.as_of,
        overrides={**models._overrides, "stg_transactions": resolved},
    )


def stored_resolved_models(models: PanelModels, folder: str) -> PanelModels:
    """``resolved_models`` with staged lines and brand matches written to ``folder`` first.

    Matching runs once and every later model starts from the stored lines.
    """
    models.materialize("stg_transactions", f"{folder}/staged")
    models.materialize("brand_matches", f"{folder}/brand_matches")
    resolved = resolved_models(models)
    resolved.materialize("stg_transactions", f"{folder}/resolved")
    return resolved
