"""Classify postings into role families with a model trained on manual labels."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, col, concat, get, lit

from boardtrail.learning.features import ModelDataset, upweight_tokens, items, words
from boardtrail.operators.relational import adaptive_skew_join


def get_unanimous_labels(labels: DataFrame) -> DataFrame:
    """Return the ``label`` of each URL whose non-null manual labels all agree on the role family."""
    bounds = labels.groupBy("absolute_url").agg(
        F.min("role_family").alias("label"), F.max("role_family").alias("other")
    )
    return bounds.filter("label = other").drop("other")


def classify_roles(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each posting's manual ``label``, ``predicted_family`` and prediction ``confidence``.

    The model is a multinomial logistic regression. It uses departments and body text as well as the title, which helps
    classify postings with vague or foreign-language titles.
    """
    labelled = adaptive_skew_join(
        postings, get_unanimous_labels(labels), ["absolute_url"]
    )
    weighted_tokens = upweight_tokens(
        concat(words("title", "title"), items("department", "departments")), times=3
    )
    dataset = ModelDataset.of(
        labelled, "label", weighted_tokens, words("text", "content_text")
    )
    families = sorted(
        row.label for row in dataset.training.select("label").distinct().collect()
    )

    if len(families) > 1:
        family_names = lit(families)
        estimator = LogisticRegression(
            family="multinomial", regParam=0.01, maxIter=25, standardization=False
        )
        scored = dataset.predict(
            estimator, array_position(family_names, col("label")) - 1, len(families)
        )
        family = get(family_names, col("prediction").cast("int"))
        confidence = array_max(vector_to_array(col("probability")))
    else:
        scored = dataset.rows
        family, confidence = (
            (lit(families[0]), lit(1.0)) if families else (lit(None), lit(None))
        )
    return scored.select(
        "job_id",
        "label",
        "is_holdout",
        family.cast("string").alias("predicted_family"),
        confidence.cast("double").alias("confidence"),
    )
