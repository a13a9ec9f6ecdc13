"""Held-out accuracy of the product category classifier."""

from pyspark.sql import functions as F

from basketlens.operators.classifier import category_classifier
from basketlens.plans.models import PanelModels
from tests.helpers import data_dir


def test_predictions_are_valid_and_accurate(spark):
    models = PanelModels(spark, data_dir("sf0.01"))
    staged = models.stg_transactions
    pred = category_classifier(models.product_categories, staged, models.dim_category)
    valid = {r.granular_category for r in models.dim_category.collect()}
    rows = pred.collect()
    assert rows and all(r.predicted_category in valid and 0.0 <= r.confidence <= 1.0 for r in rows)
    assert len({r.normalized_name for r in rows}) == len(rows)
    curated = {r.normalized_name for r in models.product_categories.collect()}
    assert not curated & {r.normalized_name for r in rows}
    truth = (
        staged.where(F.col("normalized_name").isNotNull() & (F.col("normalized_name") != ""))
        .groupBy("normalized_name")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("granular_category").alias("c"),
             F.min("granular_category").alias("g"))
        .where("n >= 3 AND c = 1")
    )
    scored = pred.join(truth, "normalized_name")
    accuracy = scored.agg(F.avg((F.col("predicted_category") == F.col("g")).cast("double"))).first()[0]
    assert accuracy >= 0.7
