"""Learning product categories from curated product names (MLlib logistic regression).

Names are split into words and character trigrams, hashed into a sparse
term-count vector, weighted by inverse document frequency and fed to a
multinomial logistic regression fitted by distributed L-BFGS; scoring applies
the broadcast model per row. Only curated names are used as labels.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.text import is_filled

# Hashed feature space: 4,096 buckets keep the per-class weights small enough
# to aggregate quickly while names still separate well.
NUM_FEATURES = 1 << 12


def name_terms(name: F.Column) -> F.Column:
    """Words and padded character trigrams of a lower-cased name."""
    lowered = F.lower(name)
    words = F.split(lowered, r"\s+")
    padded = F.concat(F.lit("  "), lowered, F.lit("  "))
    grams = F.transform(
        F.sequence(F.lit(1), F.length(padded) - 2),
        lambda i: F.concat(F.lit("#"), F.substring(padded, i, 3)),
    )
    return F.concat(F.filter(words, lambda w: w != ""), grams)


def category_classifier(
    product_categories: DataFrame,
    staged_lines: DataFrame,
    categories: DataFrame,
    reg_param: float = 0.001,
    max_iter: int = 100,
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Predicted category and confidence for every staged product name not yet curated.

    Training labels are restricted to categories of the category dimension,
    so every prediction is a valid granular category.
    """
    valid = categories.select("granular_category").distinct()
    train = (
        product_categories.join(valid, "granular_category", "left_semi")
        .select("normalized_name", "granular_category")
        .withColumn("terms", name_terms(F.col("normalized_name")))
    )
    targets = (
        staged_lines.where(is_filled("normalized_name"))
        .select("normalized_name")
        .distinct()
        .join(product_categories.select("normalized_name"), "normalized_name", "left_anti")
        .withColumn("terms", name_terms(F.col("normalized_name")))
    )
    indexer = StringIndexer(inputCol="granular_category", outputCol="label", stringOrderType="alphabetAsc")
    tf = HashingTF(inputCol="terms", outputCol="counts", numFeatures=num_features)
    idf = IDF(inputCol="counts", outputCol="features")
    lr = LogisticRegression(maxIter=max_iter, regParam=reg_param, family="multinomial")
    model = Pipeline(stages=[indexer, tf, idf, lr]).fit(train)
    labels = model.stages[0].labels
    scored = model.transform(targets)
    label_of = F.array(*[F.lit(x) for x in labels])
    return scored.select(
        "normalized_name",
        F.get(label_of, F.col("prediction").cast("int")).alias("predicted_category"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
