"""Monthly delivery of category reports to clients, from the stored flagship mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.numeric import exact_sum, from_micro
from basketlens.operators import quality, reports
from basketlens.plans.queries import stored_category_performance
from basketlens.session import output_path
from basketlens.sources.sinks import folder_name, write_csv, write_csv_per_value

DELIVERY = "parent_category string, file_kind string, row_count bigint, total_spend double"


def report_files(mart: DataFrame, year_month: str) -> dict[str, tuple[DataFrame, list]]:
    """What is delivered of each category in a month, by kind of file, and the order of its rows."""
    month = mart.where(F.col("year_month") == F.lit(year_month))
    return {
        "extract": (month, reports.slice_order()),
        "summary": (reports.category_report_summary(month), []),
        "top_brands": (reports.top_brands(month), [F.col("rank")]),
        "top_stores": (reports.top_stores(month), [F.col("rank")]),
    }


def monthly_client_delivery(spark: SparkSession, data_dir: str, year_month: str = "2026-06") -> DataFrame:
    """Four headed CSV files for each parent category of a month; rows and spend per file.

    The files lie in ``deliveries/<month>/<kind>/category=<parent category>``; a rerun
    replaces those of its month. All come from one version of the mart: the one
    stored last when the job starts. If that has a penetration outside 0 to 100 per
    cent, nothing is delivered and the result is empty.
    """
    mart = stored_category_performance(spark, data_dir)
    if not quality.check_penetration_bounds(mart).isEmpty():
        return spark.createDataFrame([], DELIVERY)
    files = report_files(mart, year_month)
    categories = files["extract"][0].select("parent_category").distinct()
    counted = []
    for kind, (rows, order) in files.items():
        path = output_path(spark, "deliveries", year_month, kind)
        own = rows.groupBy("parent_category").agg(
            F.count("*").alias("row_count"), F.round(from_micro(exact_sum("total_spend")), 2).alias("total_spend")
        )
        same = categories["parent_category"].eqNullSafe(own["parent_category"])
        counts = categories.join(own, same, "left").select(
            categories["parent_category"], F.lit(kind).alias("file_kind"),
            F.coalesce("row_count", F.lit(0)).alias("row_count"), F.coalesce("total_spend", F.lit(0.0)).alias("total_spend"),
        )
        write_csv_per_value(rows.withColumn("category", F.col("parent_category")), path, "category", order)
        # A list without rows still gets its file, which then holds the header only.
        for row in counts.where("row_count = 0").collect():
            write_csv(rows.limit(0).coalesce(1), f"{path}/{folder_name(spark, 'category', row['parent_category'])}")
        counted.append(counts)
    return reduce(DataFrame.unionByName, counted)
