"""Files that jobs deliver hold exactly the rows the jobs return."""

import json
from collections import Counter

import pytest
from basketlens.plans import queries
from basketlens.session import output_path
from basketlens.sources.sinks import read_csv, write_csv, write_partitioned
from tests.helpers import data_dir


def test_csv_keeps_padding_breaks_and_quotes(spark, tmp_path):
    values = ["  padded ", "two\nlines", 'a "quote", and comma', "", None, "\ttab", " "]
    df = spark.createDataFrame(list(enumerate(values)), "k int, v string")
    write_csv(df, str(tmp_path / "csv"))
    assert dict(read_csv(spark, str(tmp_path / "csv"), df.schema).collect()) == dict(enumerate(values))


@pytest.mark.parametrize("job, file", [
    (queries.seed_store_lookup_build, ("lookups", "store_lookup_csv")),
    (queries.seed_brand_lookup_build, ("lookups", "brand_lookup_csv")),
    (queries.brand_review_queue, ("master_data", "brand_review_csv")),
])
def test_lookup_files_equal_the_returned_rows(spark, job, file):
    returned = job(spark, data_dir("odd"))
    back = read_csv(spark, output_path(spark, *file), returned.schema)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, returned.collect()))


def test_large_months_are_written_by_several_tasks(spark, tmp_path):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(0, 200_000, numPartitions=8).selectExpr("uuid() AS v", "'2026-01' AS year_month")
        write_partitioned(rows, str(tmp_path / "mart"))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(list((tmp_path / "mart" / "year_month=2026-01").glob("part-*"))) > 1
    assert spark.read.parquet(str(tmp_path / "mart")).count() == 200_000
